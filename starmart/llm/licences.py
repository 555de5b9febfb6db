"""Find licence texts and notices by the digest of their canonical form.

Case, punctuation, line breaks, copyright lines and spelling variants do not
change what a licence says.  Texts are brought to one form without them and
their digests are joined to those of known licences.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import table_path

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or
authors of this software dedicate any and all copyright interest in the software to the public domain. We make this
dedication for the benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this software under
copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

#: Licence and text: whole licences, with and without their title, and usual one-line notices.
KNOWN = [
    ("MIT", _MIT),
    ("MIT", "MIT License " + _MIT),
    ("MIT", "The MIT License (MIT) " + _MIT),
    ("Unlicense", _UNLICENSE),
    ("Unlicense", _UNLICENSE + " For more information, please refer to <http://unlicense.org/>"),
    ("Unlicense", _UNLICENSE + " For more information, please refer to <https://unlicense.org>"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", _ISC),
    ("ISC", "ISC License " + _ISC),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
]

#: Licence and digest of whole texts in canonical form, with and without title or appendix.
_DIGESTS = Path(__file__).with_name("licence_digests.tsv")

#: Spellings that mean the same, after case and punctuation are gone.
SPELLINGS = [
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("non infringement", "noninfringement"),
    ("non commercial", "noncommercial"),
    ("copyright owner", "copyright holder"),
    ("per cent", "percent"),
]

_RESERVED = r"^(portions )?(copyright( c)?|c) ([0-9]{4}|by )|^all rights reserved$"
#: Words after "copyright" in the wording of licences themselves, where no holder is named.
_WORDING = ("notices?|holders?|ownership|doctrines?|if|owners?|owned|licen[sc]es?|licensed|laws?|acts?|treaty|treaties|statements?|interests?|rights?|"
            "permissions?|disclaimers?|claims?|infringement|protections?|status|on|in|to|for|and|or|is|are|as|that|the software|"
            "the program|the library|the work|under|with|does|resulting|applicable|patents?")
#: A copyright word or sign at the start of a line, and a holder after it.
_HOLDER = (r"^[\s#*/;%.\-]*(?i:portions\s+)?(?:"
           r"(?i:©|&copy;|copyright\s*(?:©|&copy;|\(c\)))(?!\s*(?i:<?(?:year|19xx|19yy)>?(?:\s+<?name(?:\s+of\b|$)|$)))"
           rf"|(?i:copyright):?\s+(?!(?i:{_WORDING})(?![\p{{L}}\p{{N}}]))[\p{{L}}\p{{N}}<\[{{]"
           r"|\([cC]\)\s*(?!(?:You|Contributor|Representations|If|Each|Any|An?|In|For|It|This|All|No|To|Under)[\s.])\p{Lu})")


def _spelled(plain: Column) -> Column:
    return reduce(lambda t, s: F.replace(t, F.lit(s[0]), F.lit(s[1])), SPELLINGS, plain)


def canonical_lines(text: Column) -> Column:
    """The text's lines in canonical form; copyright lines and lines without words are empty."""
    def canonical(line: Column) -> Column:
        plain = _spelled(F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " ")))
        return F.when(plain.rlike(_RESERVED) | line.rlike(_HOLDER), "").otherwise(plain)
    return F.transform(F.split(text, "\n", -1), canonical)


def _whole(lines: Column) -> Column:
    return _spelled(F.array_join(F.filter(lines, lambda line: line != ""), " "))  # spellings broken over lines


def known_digests(spark: SparkSession, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """(licence, digest) of the known texts, or of KNOWN and the stored digests: a table of fixed size."""
    texts = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text")) for name, text in known or KNOWN])
    digests = spark.range(1).select(F.explode(texts).alias("k")) \
        .select("k.licence", F.sha2(_whole(canonical_lines(F.col("k.text"))), 256).alias("digest"))
    if known is None:
        stored = F.split(F.lit(_DIGESTS.read_text().strip()), "\n")
        digests = digests.union(spark.range(1).select(F.explode(stored).alias("k"))
                                .select(F.split_part("k", F.lit("\t"), F.lit(1)), F.split_part("k", F.lit("\t"), F.lit(2))))
    return digests.distinct()


def licence_matches(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    known: list[tuple[str, str]] | None = None) -> DataFrame:
    """(key, line, licence) for every text, and every line of a text, that is a known licence.

    ``line`` counts from 0; it is null where the whole text is the licence.
    Null and empty texts match nothing, repeated rows match repeatedly, and
    other columns are ignored, whatever their names.
    """
    lines = docs.select(F.col(key).alias("key"), canonical_lines(F.col(text)).alias("lines"))
    parts = F.concat(F.array(_whole(F.col("lines"))), "lines")
    return lines.select("key", F.posexplode(parts).alias("place", "part")).where("part <> ''") \
        .select("key", "place", F.sha2("part", 256).alias("digest")) \
        .join(F.broadcast(known_digests(docs.sparkSession, known)), "digest") \
        .select(F.col("key").alias(key), F.when(F.col("place") > 0, F.col("place") - 1).alias("line"), "licence")


def licensed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences in all documents."""
    return licence_matches(spark.read.parquet(table_path(source_dir, "documents")))
