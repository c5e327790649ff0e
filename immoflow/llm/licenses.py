"""Licence lookup by canonical digest.

Texts are brought to a canonical form (case, punctuation, copyright lines and equivalent
spellings no longer matter) and whole texts are matched to known licences by digest. A
notice that stands on a line of its own is such a whole text too.
"""

from __future__ import annotations

import math
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immoflow.llm.common import documents

_WARRANTY = '''THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.'''
_ISC_WARRANTY = '''THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.'''
_BSD_WARRANTY = '''THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN
NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS;
OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.'''
_BSD_TERMS = '''Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.'''

# Short licences without copyright lines, each with the titles it usually bears; the first is its owner's.
_SHORT = [
    ("MIT", ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "MIT", "Expat License"], f'''Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do
so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
{_WARRANTY}'''),
    ("ISC", ["ISC License", "The ISC License", "ISC", "ISC License (ISC)", "ISC License (ISCL)", "The ISC License (ISC)"], f'''Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies.
{_ISC_WARRANTY}'''),
    ("0BSD", ["Zero-Clause BSD", "Zero-Clause BSD License", "BSD Zero Clause License", "BSD Zero-Clause License (0BSD)", "BSD 0-Clause License", "0BSD"], f'''Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
{_ISC_WARRANTY}'''),
    ("BSD-2-Clause", ["BSD 2-Clause License", "The BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License", "FreeBSD License", "BSD License", "The BSD License"], f"{_BSD_TERMS}\n{_BSD_WARRANTY}"),
    ("BSD-3-Clause", ["BSD 3-Clause License", "The BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License", "Modified BSD License", "BSD License", "The BSD License"], f'''{_BSD_TERMS}
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission.
{_BSD_WARRANTY}'''),
]

_NOTICES = [
    ("MIT", "notice", "Released under the MIT License."),
    ("MIT", "notice", "Licensed under the MIT License."),
    ("Apache-2.0", "notice", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "notice", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "notice", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "notice", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "notice", "Licensed under CC BY-NC 4.0."),
    ("MIT", "notice", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "notice", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-3-Clause", "notice", "SPDX-License-Identifier: BSD-3-Clause"),
    ("GPL-3.0", "notice", "SPDX-License-Identifier: GPL-3.0"),
]

# Where long licences may begin when their title is left out, and end when their appendix is.
_STARTS = r"(?m)^[ \t]*(?=Everyone is permitted|Preamble|TERMS AND CONDITIONS FOR USE|1\. Definitions|Creative Commons Corporation|CREATIVE COMMONS CORPORATION|Statement of Purpose|CC0 1\.0 Universal|Creative Commons Attribution.* Public License|THE WORK \(AS DEFINED|License$|By exercising)"
_ENDS = r"(?m)^[ \t]*(?=END OF TERMS AND CONDITIONS|APPENDIX: How|How to Apply|Exhibit [AB] -|EXHIBIT A|=+\s+Creative Commons is not a party|Creative Commons is not a party|Creative Commons Notice)"
_TITLES = {"Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache License\nVersion 2.0, January 2004"],
           "GPL-2.0": ["GNU General Public License v2.0", "The GNU General Public License (GPL)\nVersion 2, June 1991"],
           "GPL-3.0": ["GNU General Public License v3.0", "GNU General Public License\nVersion 3"],
           "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"]}
# Addresses of the Free Software Foundation over the years; the newest copies name web pages instead.
_ADDRESS = r"51 Franklin St(?:reet)?, Fifth Floor, Boston,? MA\s+02110-1301,?\s+USA"
_ADDRESSES = ["59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA", "675 Mass Ave, Cambridge, MA 02139, USA"]


def _short_variants(titles: list[str], body: str) -> list[str]:
    """The text under each title and under none, also without numbers and in its older wording."""
    bodies = [body.strip(), re.sub(r"(?m)^\d\. ", "", body.strip()), body.strip().replace("and/or distribute", "and distribute")]
    return [f"{title}\n{b}" for b in bodies for title in [*titles, ""]]


def _long_variants(name: str, body: str) -> list[str]:
    """The text with its own title, others and none, with and without its appendix, and with older addresses."""
    starts = [m.start() for m in re.finditer(_STARTS, body) if m.start() < 3000]
    heads = [body, *(body[a:] for a in starts), *(f"{title}\n{body[starts[0]:]}" for title in _TITLES.get(name, []))]
    whole = [h[:e] for h in heads for e in [len(h), *(m.start() for m in re.finditer(_ENDS, h) if m.start() > len(h) / 2)]]
    # A template line for the copyright is gone once it has been filled in.
    whole += [re.sub(r"(?m)^.*\[yyyy\].*$", "", w) for w in whole]
    web = [re.sub(_ADDRESS, "https://fsf.org/", re.sub(r"write to the Free Software\s+Foundation, Inc\., " + _ADDRESS, "see https://www.gnu.org/licenses/", w)) for w in whole]
    return whole + [re.sub(_ADDRESS, a, w) for w in whole for a in _ADDRESSES] + web + [w.replace("Ty Coon", "Moe Ghost") for w in web]


def _catalogue() -> list[tuple[str, str, str]]:
    """license, kind and body of every known text variant and notice; no two bodies have the same words."""
    texts = [(name, v) for name, titles, body in _SHORT for v in _short_variants(titles, body)]
    for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt")):
        texts += [(path.stem, v) for v in _long_variants(path.stem, path.read_text(encoding="utf-8"))]
    rows = {}
    for name, kind, body in [*((n, "text", v) for n, v in texts), *_NOTICES]:
        rows.setdefault(" ".join(re.findall(r"[^\W_]+", body.lower())), (name, kind, body))
    return list(rows.values())


# Licence texts in their usual variants, and one-line notices.
KNOWN = _catalogue()

# Spellings that mean the same in a licence, compared in lower case.
SPELLINGS = {"licence": "license", "sub license": "sublicense", "non commercial": "noncommercial", "non infringement": "noninfringement",
             "organisation": "organization", "acknowledgement": "acknowledgment",
             "favour": "favor", "copyright owner": "copyright holder", "https": "http"}

_COPYRIGHT_LINE = r"(?im)^[^\p{L}\p{N}\n]*(?:copyright[^\p{L}\p{N}\n]*(?:\(c\)|©|\d{4}).*|\(c\)[^\p{L}\n]*\d{4}.*|©.*|all rights reserved[^\p{L}\n]*)$"


def canonical_lines(text: Column) -> Column:
    """The text's lines in canonical form: lower-case words with single spaces, none empty."""
    plain = F.regexp_replace(F.lower(F.regexp_replace(text, _COPYRIGHT_LINE, "")), r"[^\p{L}\p{N}\n]+", " ")
    return F.filter(F.transform(F.split(plain, "\n"), lambda x: F.trim(x)), lambda x: x != "")


def respelled(text: Column) -> Column:
    """Canonical text with equivalent spellings made equal. Words only: it holds no line feed."""
    for one, other in SPELLINGS.items():
        text = F.replace(text, F.lit(one), F.lit(other))
    return text


def known_licenses(spark: SparkSession, known: list[tuple[str, str, str]] = KNOWN) -> DataFrame:
    """The catalogue: license, kind, and the digest of each canonical text."""
    table = spark.createDataFrame(known, "license string, kind string, body string")
    whole = respelled(F.array_join(canonical_lines(F.col("body")), " "))
    return table.select("license", "kind", F.sha2(whole, 256).alias("digest"), F.length(whole).alias("length"))


def find_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per input row: doc_id, the licence the whole text is, and licences of its notices.

    ``text_license`` is null unless the entire text is a known licence text or notice.
    ``notices`` lists, in order, the distinct licences whose notice stands on a line of its
    own; it is empty for null and empty texts. Only doc_id and text are read.

    The catalogue has a fixed size and is broadcast. Only texts of a length that occurs in it
    are hashed: digests of texts of another length cannot be equal.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    bounds = known.agg(F.min("length"), F.max("length"), F.max(F.when(F.col("kind") == "notice", F.col("length")))).first()
    # No two spellings change the length of the same word, so a text changes by no more than the one that changes most.
    changes = [len(one) / len(other) for one, other in SPELLINGS.items()]
    low = math.floor((bounds[0] or 0) * min(changes))
    high, notice = (math.ceil((n or 0) * max(changes)) for n in bounds[1:])
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    texts = lines.select("doc_id", F.monotonically_increasing_id().alias("row"), F.concat(
        F.when(F.aggregate("lines", F.lit(0), lambda n, x: n + F.length(x) + 1).between(low, high + 1),
               F.array(F.struct(F.lit("whole").alias("part"), F.array_join("lines", " ").alias("body")))).otherwise(F.array()),
        F.transform(F.filter("lines", lambda x: F.length(x).between(low, notice)), lambda x: F.struct(F.lit("line").alias("part"), x.alias("body"))),
    ).alias("texts"))
    digest = F.sha2(respelled(F.col("t.body")), 256)
    matched = (texts.select("doc_id", "row", F.explode_outer("texts").alias("t")).select("doc_id", "row", "t.part", digest.alias("digest"))
               .join(F.broadcast(known.select("license", "kind", "digest").dropDuplicates(["digest"])), "digest", "left"))
    return matched.groupBy("row", "doc_id").agg(
        F.min(F.when(F.col("part") == "whole", F.col("license"))).alias("text_license"),
        F.array_sort(F.collect_set(F.when((F.col("part") == "line") & (F.col("kind") == "notice"), F.col("license")))).alias("notices"),
    ).drop("row")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences that documents consist of or carry as a notice."""
    return find_licenses(documents(spark, data_dir))
