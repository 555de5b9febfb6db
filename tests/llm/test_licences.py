from starmart.llm.licences import KNOWN, known_digests, licence_matches


def test_variants_match_and_other_texts_do_not(spark):
    mit = KNOWN[0][1]
    texts = ["MIT LICENCE\n\nCopyright (c) 2020 Someone\n" + mit.replace("Software", "SOFTWARE").replace(" ", "  "),
             mit.replace("free of charge", "for a fee"), "prose\n  licensed under the apache licence; version 2.0\nprose",
             None, "", "\n\n", "Copyright 2020 A\nAll rights reserved.", "Released under the MIT License.", "x " * 50_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(2, texts[2], "x")],
                                 "doc_id long, text string, digest string")
    got = sorted(map(tuple, licence_matches(docs).collect()), key=str)
    assert got == sorted([(0, None, "MIT"), (2, 1, "Apache-2.0"), (2, 1, "Apache-2.0"), (7, None, "MIT"), (7, 0, "MIT")], key=str)
    assert licence_matches(docs.limit(0)).collect() == []


def test_copyright_lines_in_any_form(spark):
    """Made-up holders; the licence's own lines about copyright count, wherever they are broken."""
    mit = KNOWN[0][1]
    lines = ["Copyright (c) Microsoft Corporation.", "Copyright The Authors", "(c) Jane Doe", "© 2020 Jane Doe", "© Jane Doe",
             "# Copyright: Élan Ltd", "Copyright (c) [year] [fullname]"]
    texts = [f"{line}\n\n{mit}" for line in lines]
    texts += [mit.replace(" copyright", "\ncopyright").replace(" COPYRIGHT", "\nCOPYRIGHT"), mit.replace("The above copyright notice", "")]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert sorted(r.doc_id for r in licence_matches(docs).collect() if r.line is None) == [*range(len(lines) + 1)]


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
%sTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""


def test_whole_texts_of_other_licences(spark):
    texts = ["BSD 2-Clause License\n\nCopyright (c) 2020, Jane Doe\n\n" + BSD % "", BSD % NAMES, BSD % "3. Pay first.\n"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert sorted(map(tuple, licence_matches(docs).collect())) == [(0, None, "BSD-2-Clause"), (1, None, "BSD-3-Clause")]
    stored = {r.licence for r in known_digests(spark).collect()}
    assert stored >= {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"}
