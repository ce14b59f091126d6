"""Feed files that used to lose rows: late files, quote characters, loose values, wrong names."""

from __future__ import annotations

import os
import time

import pytest

from cardwatch.functions import file_date, parse_amount, parse_timestamp
from cardwatch.plans import feed_jobs
from cardwatch.sources.files import read_transaction_files
from tests.conftest import rows_of

HEADER = "transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal"


def _file(folder, day: str, *lines: str, days_old: int = 0) -> None:
    path = folder / f"transactions_{day}.txt"
    path.write_text("\n".join([HEADER, *lines]) + "\n", encoding="utf-8")
    then = time.time() - 86400 * days_old
    os.utime(path, (then, then))


def test_a_quote_character_is_part_of_its_field(spark, tmp_path):
    _file(tmp_path, "01032026", '1;2026-03-01 00:00:00;"5;9;PAYMENT;SUCCESS;"P1')
    (row,) = read_transaction_files(spark, str(tmp_path)).collect()
    assert tuple(row)[2:7] == ('"5', "9", "PAYMENT", "SUCCESS", '"P1')


def test_a_trailing_newline_is_no_part_of_a_value(spark):
    df = spark.createDataFrame([("12\n", "2026-03-01 00:00:00\n"), ("12", "2026-03-01 00:00:00")], "a string, t string")
    rows = df.select(parse_amount("a").alias("a"), parse_timestamp("t").alias("t")).collect()
    assert tuple(rows[0]) == (None, None) and None not in tuple(rows[1])


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", ["transactions_31022026.txt", "transactions.txt"])
def test_a_name_without_a_date_fails_in_any_session(spark, ansi, name):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="no valid date"):
            spark.createDataFrame([(name,)], "n string").select(file_date("n")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_contents_of_repeated_ids_are_shuffled_as_digests(spark, tmp_path):
    fields = "transaction_id string, transaction_date string, amount string, card_num string, oper_type string, oper_result string, terminal string, file_name string"
    same = ("1", "d", "5", "7", "p", "s", "t", "f")
    rows = [same, same, ("2", "d", "51", "2", "p", "s", "t", "f"), ("2", "d", "5", "12", "p", "s", "t", "g"), ("3", None, "5", "7", "p", "s", "t", "f"), ("3", "", "5", "7", "p", "s", "t", "f")]
    spark.createDataFrame(rows, fields).write.parquet(str(tmp_path / "transaction_files.parquet"))
    found = feed_jobs.duplicate_transactions(spark, str(tmp_path))
    assert sorted(rows_of(found)) == [("1", 2, 1, 1), ("2", 2, 2, 2), ("3", 2, 1, 2)]
    assert "md5" in found._jdf.queryExecution().optimizedPlan().toString()
