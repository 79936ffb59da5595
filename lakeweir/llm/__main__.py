from lakeweir.cli import create_command_parser, run
from lakeweir.llm import queries

run(
    create_command_parser(
        "lakeweir.llm", "Prepare a text corpus for language-model training.", queries
    )[0]
)
