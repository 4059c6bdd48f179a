"""Delimited text: a headed TSV read by name and the heaviest rows as CSV."""

import glob
import os

from clickgraph.operators.traffic import heaviest_pairs
from clickgraph.sources import dump

# Rows made up for the test: a numeric id column first, so columns must be
# picked by header name; n values 9 and 10; two rows tied at the cut.
TSV = (
    "id\tn\tprev_title\tcurr_title\ttype\n"
    "1\t9\tA\tB\tlink\n"
    "2\t10\tother-google\tSay_\"Hi\",_Café\tother\n"
    "3\t7\t\tC\tother\n"
    "4\t7\tB\tD\tlink\n"
    "5\t7\tB\tE\tlink\n"
    "6\t3\tB\tF\tlink\n"
)


def write_tsv(tmp_path):
    path = tmp_path / "dump.tsv"
    path.write_text(TSV, encoding="utf-8")
    return str(path)


def test_tsv_columns_are_bound_by_name(spark, tmp_path):
    rows = dump.read_pairs_tsv(spark, write_tsv(tmp_path)).collect()
    assert [r.n for r in rows] == [9, 10, 7, 7, 7, 3]
    assert rows[1].curr_title == 'Say_"Hi",_Café'
    assert rows[2].prev_title is None


def test_heaviest_rows_sort_numerically_and_break_ties(spark, tmp_path):
    pairs = dump.read_pairs_tsv(spark, write_tsv(tmp_path))
    top = [(r.position, r.n, r.curr_title) for r in heaviest_pairs(pairs, k=4).orderBy("position").collect()]
    assert top == [(1, 10, 'Say_"Hi",_Café'), (2, 9, "B"), (3, 7, "D"), (4, 7, "E")]


def test_csv_round_trip_is_exact(spark, tmp_path):
    rows = [
        ("other-google", 'Say_"Hi",_Café', 10, "other"),
        ("", "C", 7, "other"),
        (None, "D ", 5, "link"),
        ("O'Brien, Jr.", " lead", None, None),
    ]
    df = spark.createDataFrame(rows, "prev_title string, curr_title string, n bigint, type string")
    out = str(tmp_path / "csv")
    dump.write_pairs_csv(df, out)
    text = open(glob.glob(os.path.join(out, "*.csv"))[0], encoding="utf-8").read()
    assert text.splitlines()[0] == "prev_title,curr_title,n,type"
    assert '"Say_""Hi"",_Café"' in text
    back = [tuple(r) for r in dump.read_pairs_csv(spark, out).collect()]
    assert sorted(back, key=str) == sorted(rows, key=str)
