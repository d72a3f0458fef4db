"""Licence recognition on short texts and on documents with planted licence lines."""

from nearfield.llm import licences
from odd_rows import ODD_TEXTS, documents

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
NAMES = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written permission.
"""
ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the University.
"""
HOLDERS = ["the University", "Google Inc.", "A. B. Smith & Co. Ltd.", "the University of\n * Somewhere, Dept. of Energy"]
CASES = {
    "Some words\nLicensed under the Apache License, Version 2.0.\nMore words": ["Apache-2.0"],
    'Licensed under the Apache License, Version 2.0 (the "License");\n you may not use this file except in '
    "compliance with the License.": ["Apache-2.0"],
    BSD: ["BSD-2-Clause"],
    BSD + NAMES: ["BSD-3-Clause"],
    **{BSD + NAMES.replace("the copyright holder", h): ["BSD-3-Clause"] for h in HOLDERS},
    BSD + "3. The name of the author may not be used to endorse or promote products derived\nfrom this software "
          "without specific prior written permission.": ["BSD-3-Clause"],
    BSD + ADVERTISING + NAMES.replace("the copyright holder", "the University"): ["BSD-4-Clause"],
    "Released under the MIT License. Licensed under CC BY-NC 4.0.": ["MIT", "CC-BY-NC-4.0"],
    "Released under the MIT License of a sort.": [],
    "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0-only"],
    # Made up: long stretches without a Latin letter, digit or stop mark.
    "\u672c" * 50_000 + " Released under the MIT License.": ["MIT"],
    "1. " + "-" * 50_000 + " " * 50_000 + "\nReleased under the MIT License.": ["MIT"],
}


def test_small_texts(spark):
    docs = documents(spark, [*CASES, *ODD_TEXTS], "licences sentence_ids")
    found = [r["licences"] for r in licences.scan_licences(docs).orderBy("doc_id").collect()]
    assert found == [*CASES.values(), *[[] for _ in ODD_TEXTS]]
    assert licences.scan_licences(documents(spark, [])).count() == 0
