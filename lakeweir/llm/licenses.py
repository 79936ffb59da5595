"""Licence detection by hashing canonicalised text, using only built-in Spark functions.

The canonical form ignores case, punctuation, line breaks, copyright lines and equivalent spellings, in the spirit of
the SPDX matching guidelines. Its SHA-256 digest is the join key against the known licence texts. Each document is
matched in full to detect licence files, and line by line to detect one-line notices. Matching is exact: any other
change of wording prevents a match.

Null or empty text gets the digest of the empty string and no licence. Every input row produces one output row,
including duplicates and rows with a null id. If several known texts share a canonical form, the first id in sort order
is reported; known texts with a null id or no words are ignored.
"""

import itertools
import json
import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_remove,
    broadcast,
    col,
    collect_set,
    count_if,
    explode,
    from_json,
    get,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sequence,
    sha2,
    sort_array,
    split,
    trim,
    when,
)

from lakeweir.llm.documents import select_id_and_text, text_checksum
from lakeweir.llm.scratch import stored
from lakeweir.operators.joins import skew_aware_join

# Maps each spelling variant to its canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "non commercial": "noncommercial",
    "offence": "offense",
    "organisation": "organization",
    "per cent": "percent",
    "practise": "practice",
    "programme": "program",
    "recognised": "recognized",
    "sub licence": "sublicense",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

# Titles commonly added to licences whose official text has none.
TITLES = {
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License", "The ISC License"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
}

# A one-line notice consists of a subject, a verb and a licence name.
NOTICE_SUBJECTS = [
    "",
    "This work is",
    "This file is",
    "This software is",
    "This project is",
]
NOTICE_VERBS = ["licensed under", "released under", "distributed under"]
NOTICE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPLv3"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        'the Apache License, Version 2.0 (the "License")',
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}
RIGHTS_RESERVED_NOTICE = ("LicenseRef-All-Rights-Reserved", "All rights reserved.")

# Matches a copyright line, optionally after comment markers, but not a sentence that merely wraps at "copyright".
COPYRIGHT_LINE_PATTERN = r"(?m)^[^\p{L}\p{N}\r\n©(]*+(?:copyright:?\h*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\h*\d{4}).*"

# Maximum number of digests to broadcast (about 10 MB).
BROADCAST_DIGESTS = 100_000


def common_licenses(spark: SparkSession) -> DataFrame:
    """Return `license_id` and `text` for common licences and their notices. Union with your own texts to extend it."""
    licenses = [RIGHTS_RESERVED_NOTICE]
    for file in (files(__package__) / "license_texts").iterdir():
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        bulleted = [re.sub(r"(?m)^\d\. ", "* ", text)] if name.startswith("BSD") else []
        without_appendix = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        for body in {text, without_appendix, *bulleted}:
            licenses += [
                (name, f"{title}\n{body}") for title in ["", *TITLES.get(name, [])]
            ]
    for name, phrases in NOTICE_NAMES.items():
        licenses.append((name, f"SPDX-License-Identifier: {name}"))
        licenses += [
            (name, " ".join(parts))
            for parts in itertools.product(NOTICE_SUBJECTS, NOTICE_VERBS, phrases)
        ]
    texts = explode(from_json(lit(json.dumps(licenses)), "array<array<string>>")).alias(
        "known"
    )
    return (
        spark.range(1)
        .select(texts)
        .select(col("known")[0].alias("license_id"), col("known")[1].alias("text"))
    )


def scan_licenses(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Return `doc_id`, `canonical_sha256`, `license_id` (full-text match) and `notices` (single-line matches)."""
    canonical = _canonicalise_texts(
        select_id_and_text(documents).withColumn("text_check", text_checksum())
    )
    candidates = canonical.select(
        "doc_id", "text_check", posexplode_outer(array_prepend("lines", col("whole")))
    )
    candidates = candidates.selectExpr(
        "doc_id", "text_check", "pos = 0 AS entire", "sha2(col, 256) AS digest"
    )
    matched = _join_license_digests(candidates, _build_license_digests(known)).filter(
        "entire OR license_id IS NOT NULL"
    )
    is_full_text = col("entire")
    results = matched.groupBy("doc_id", "text_check").agg(
        count_if(is_full_text).alias("repeats"),
        F.min(when(is_full_text, col("digest"))).alias("canonical_sha256"),
        F.min(when(is_full_text, col("license_id"))).alias("license_id"),
        sort_array(collect_set(when(~is_full_text, col("license_id")))).alias(
            "notices"
        ),
    )
    return results.withColumn("repeats", explode(sequence(lit(1), "repeats"))).drop(
        "text_check", "repeats"
    )


def _build_license_digests(known: DataFrame) -> DataFrame:
    canonical = when(col("whole") != "", col("whole")).otherwise(get("lines", 0))
    by_digest = _canonicalise_texts(known.select("license_id", "text")).groupBy(
        sha2(canonical, 256).alias("digest")
    )
    return stored(
        by_digest.agg(F.min("license_id").alias("license_id")), "license-digests"
    ).dropna()


def _join_license_digests(candidates: DataFrame, digests: DataFrame) -> DataFrame:
    """Left join the licence digests. If too large to broadcast, shuffle and salt the digests of very common lines."""
    if digests.count() <= BROADCAST_DIGESTS:
        return candidates.join(broadcast(digests), "digest", "left")
    return skew_aware_join(
        stored(candidates, "line-digests"),
        digests,
        ["digest"],
        "left",
        spread_by=["doc_id", "text_check"],
    )


def _canonicalise_texts(texts: DataFrame) -> DataFrame:
    """Replace `text` with its canonical `lines` and `whole`, their concatenation minus "all rights reserved" lines."""
    cleaned = replace(
        regexp_replace(lower("text"), COPYRIGHT_LINE_PATTERN, ""),
        lit("&"),
        lit(" and "),
    )
    texts = texts.withColumn("text", regexp_replace(cleaned, r"[^\p{L}\p{N}\n]+", " "))
    lines = split(trim(_normalise_spelling(col("text"))), " ?\n ?")
    full_text = array_join(array_remove("lines", "all rights reserved"), " ")
    return (
        texts.withColumn("lines", array_remove(lines, ""))
        .withColumn("whole", full_text)
        .drop("text")
    )


def _normalise_spelling(words: Column) -> Column:
    """Canonicalise spelling variants. A single regex pre-check skips the replacements for the many texts with none."""
    patterns = {
        variant.replace(" ", r"\s+"): canonical
        for variant, canonical in EQUIVALENT_SPELLINGS.items()
    }
    normalised = words
    for pattern, canonical in patterns.items():
        normalised = regexp_replace(normalised, rf"(?<!\S){pattern}(?!\S)", canonical)
    return when(words.rlike(rf"(?<!\S)(?:{'|'.join(patterns)})"), normalised).otherwise(
        words
    )
