"""CSV import on small files made up for the test, some of them deliberately malformed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.csv_import import CSV_OPTIONS, KEEP_SPACE, scan_csv
from ledgerlens.sources.records import RECORD_COLUMNS, read_records

SCHEMA = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("balance", T.DoubleType()), T.StructField("note", T.StringType())])


def test_good_and_rejected_rows_add_up(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'Note,Customer ID,Extra,Balance\n'
        '"two\nlines, ""quoted""",9007199254740993,x,1.5\n'
        ',12.0,,\n'
        '"bad number, ""here""",3,,12a\n'
        'two faults,3.5,,NaN\n'
        'too short,4\n'
        'too long,5,x,1.0,more\n'
        'fine,99999999999999999999999,,1\n'
        'last ,6,"",-2e3\n'
    )
    rows = scan_csv(spark, str(tmp_path), SCHEMA, "customer_id").collect()
    good = sorted(tuple(r)[:3] for r in rows if r["reason"] is None)
    assert good == [(6, -2000.0, "last "), (12, None, None), (9007199254740993, 1.5, 'two\nlines, "quoted"')]
    rejects = {next(w for w in ("bad number", "two faults", "short", "long", "fine") if w in r["record"]): r for r in rows if r["reason"]}
    assert {word: (r["customer_id"], r["reason"]) for word, r in rejects.items()} == {
        "bad number": (3, "value"), "two faults": (None, "value"), "short": (4, "fields"), "long": (5, "fields"), "fine": (None, "value"),
    }
    assert all(r["balance"] is None and r["note"] is None for r in rejects.values())
    assert rejects["bad number"]["record"].startswith('"bad number, ""here""",3,')
    assert len(rows) == 8


def test_missing_columns_are_named(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Note\nx\n")
    with pytest.raises(ValueError, match="missing required columns: customer_id, balance"):
        scan_csv(spark, str(tmp_path), SCHEMA)


def test_record_table_survives_the_round_trip(spark, odd, tmp_path):
    records = read_records(spark, odd)
    records.write.options(**CSV_OPTIONS, **KEEP_SPACE).csv(str(tmp_path / "out"))
    found = scan_csv(spark, str(tmp_path / "out"))
    assert found.where("reason is not null").count() == 0
    expected = records.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name for f in records.schema])
    again = found.select(*RECORD_COLUMNS)
    assert again.exceptAll(expected).count() == expected.exceptAll(again).count() == 0
