"""Tables, constraints and topics of the shop database, the CDC source."""

from collections.abc import Mapping
from dataclasses import dataclass, field

Columns = Mapping[str, str]

SERVER_NAME = "postgres"
MAX_TEXT_LENGTH = 255

# Payment statuses as stored in the source database: paid, rejected, expired and (purchases only) pending.
PAID = "Pago"
REJECTED = "Rejeitado"
EXPIRED = "Expirado"
PENDING = "Pendente"
PAYMENT_STATUSES = (PAID, REJECTED, EXPIRED)

# CDC operation codes: snapshot read, create, update and delete.
READ, CREATE, UPDATE, DELETE = "r", "c", "u", "d"
OPERATIONS = (READ, CREATE, UPDATE, DELETE)


def ddl(columns: Columns) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def struct_ddl(columns: Columns) -> str:
    """Format column names and types as a DDL struct type."""
    return f"struct<{ddl(columns)}>"


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the `id` of the `parent` table."""

    column: str
    parent: str


@dataclass(frozen=True)
class SourceTable:
    """A table in the source database. Its primary key is the text column `id`."""

    schema_name: str
    name: str
    columns: Columns
    foreign_key: ForeignKey | None = None
    allowed_values: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def qualified_name(self) -> str:
        return f"{self.schema_name}.{self.name}"

    @property
    def value_columns(self) -> list[str]:
        """All columns except the primary key."""
        return [name for name in self.columns if name != "id"]

    @property
    def wire_columns(self) -> dict[str, str]:
        """The schema as serialized in change records, with timestamps as epoch microseconds."""
        return {
            name: "bigint" if dtype == "timestamp_ntz" else dtype
            for name, dtype in self.columns.items()
        }

    def topic(self, server: str = SERVER_NAME) -> str:
        return f"{server}.{self.qualified_name}"


USERS = SourceTable(
    "usuario",
    "usuario",
    {
        "id": "string",
        "nome": "string",
        "sobrenome": "string",
        "idade": "int",
        "telefone": "string",
        "email": "string",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
)

ADDRESSES = SourceTable(
    "usuario",
    "endereco",
    {
        "id": "string",
        "usuario_id": "string",
        "rua_logradouro": "string",
        "numero": "int",
        "cidade": "string",
        "estado": "string",
        "pais": "string",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    ForeignKey("usuario_id", "usuario"),
)

PURCHASES = SourceTable(
    "compras",
    "compras",
    {
        "id": "string",
        "usuario_id": "string",
        "valor": "string",
        "metodo_pagamento": "string",
        "status_pedido": "string",
        "status_pagamento": "string",
        "expira_em": "timestamp_ntz",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    ForeignKey("usuario_id", "usuario"),
)

PAYMENTS = SourceTable(
    "compras",
    "pagamento",
    {"id": "string", "compra_id": "string", "status": "string"},
    ForeignKey("compra_id", "compras"),
    {"status": PAYMENT_STATUSES},
)

# In foreign key dependency order: parent tables before child tables.
TABLES = (USERS, ADDRESSES, PURCHASES, PAYMENTS)


def get_table_by_name(qualified_name: str) -> SourceTable:
    """Look up a source table by its qualified name, `schema.table`."""
    for table in TABLES:
        if table.qualified_name == qualified_name:
            return table
    table_names = ", ".join(table.qualified_name for table in TABLES)
    raise ValueError(
        f"Unknown table {qualified_name!r}; the published tables are {table_names}"
    )
