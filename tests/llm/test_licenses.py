from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from immoflow.llm import licenses
from tests.llm.rows import corpus, table


def test_spelling_case_and_copyright_lines_do_not_matter(spark):
    mit = next(body for name, kind, body in licenses.KNOWN if (name, kind) == ("MIT", "text"))
    head, rest = mit.split("\n", 1)
    rows = corpus() + [
        (1001, f"{head}\n\nCopyright (c) 2019 Some Author\n\n{rest}"),
        (1002, mit.upper().replace("SUBLICENSE", "SUB-LICENSE").replace(" ", "  ")),
        (1003, mit + "\nand one more condition"),
        (1004, "text\nReleased under the MIT Licence\nmore\nlicensed under CC BY-NC 4.0!"),
        (1005, "Released under the MIT License."),
        (1006, "Not released under the MIT License."),
        (1004, "a repeated id"),
    ]
    got = {(r.doc_id, r.text_license, tuple(r.notices)) for r in licenses.find_licenses(table(spark, rows, "license")).collect() if r.doc_id > 1000}
    assert got == {(1001, "MIT", ()), (1002, "MIT", ()), (1003, None, ()), (1004, None, ("CC-BY-NC-4.0", "MIT")),
                   (1005, "MIT", ("MIT",)), (1006, None, ()), (1004, None, ())}


def test_whole_texts_with_other_titles_and_without_one(spark):
    folder = Path(licenses.__file__).with_name("license_texts")
    long = {path.stem: path.read_text() for path in folder.glob("*.txt")}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0"} <= set(long)
    mit = next(body for name, kind, body in licenses.KNOWN if (name, kind) == ("MIT", "text")).split("\n", 1)[1]
    apache = long["Apache-2.0"]
    texts = [*long.items(), ("MIT", mit), ("MIT", "The MIT License (MIT)\n\nCopyright (c) 2020 Somebody\n\n" + mit),
             ("Apache-2.0", apache[:apache.index("APPENDIX")]), ("Apache-2.0", apache[apache.index("TERMS AND"):]),
             ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2020 Somebody")),
             ("GPL-2.0", long["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")),
             (None, apache[:9000])]
    got = {r.doc_id: r.text_license for r in licenses.find_licenses(table(spark, [(i, t) for i, (_, t) in enumerate(texts)])).collect()}
    assert got == {i: name for i, (name, _) in enumerate(texts)}


def test_every_row_is_reported_once(spark):
    docs = table(spark, corpus(), "digest")
    assert licenses.find_licenses(docs).count() == docs.count()
    assert licenses.find_licenses(docs.where(F.lit(False))).count() == 0


def test_known_texts_have_distinct_digests(spark):
    known = licenses.known_licenses(spark)
    assert known.select("digest").distinct().count() == len(licenses.KNOWN)


def test_spellings_may_shorten_a_text_a_lot(spark):
    body = "non-commercial https " * 60  # made up for the test
    known = licenses.known_licenses(spark, [("Own", "text", body)])
    docs = table(spark, [(1, body), (2, body.replace("non-c", "nonc").replace("https", "http")), (3, body + "more")])
    assert {r.doc_id: r.text_license for r in licenses.find_licenses(docs, known).collect()} == {1: "Own", 2: "Own", 3: None}
