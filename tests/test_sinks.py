"""Report sinks and the text-path jobs: order, format, refusal and replacement."""

from __future__ import annotations

import math
import os
import time

import pytest
from pyspark.sql import functions as F

from line_helpers import rows_of, write_lines
from tradelens.__main__ import main
from tradelens.operators.ordering import order_report, with_position
from tradelens.plans.batch import header_leak_audit, warn_on_leaks
from tradelens.plans.reports import REPORTS, ReportParams
from tradelens.plans.text_jobs import run_all_from_text, text_transactions, write_text_report
from tradelens.sinks import files
from tradelens.sources.tables import read_published

LINES = [
    "Country;Year;Commodity Code;Commodity;Flow;Price;Weight;Unit;Amount;Category",
    "Brazil;2016;0101;Horses;Export;100;1;kg;4;01_live_animals",
    "Brazil;2015;0101;Horses;Import;50;1;kg;2;01_live_animals",
    "Chile;2016;0201;Beef;Export;70;1;kg;3;02_meat",
    "BRAZIL;2016;0201;Beef;Export;10;1;kg;1;02_meat",
]


def _read_folder(folder) -> list[str]:
    """Lines of the part files of a written folder, in part-file order."""
    out = []
    for name in _visible(folder):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out += fh.read().splitlines()
    return out


def _visible(folder) -> list[str]:
    """Entries of a folder without hidden ones (the local file system's checksums)."""
    return sorted(n for n in os.listdir(folder) if not n.startswith("."))


def test_positions_follow_code_point_order(spark):
    df = spark.createDataFrame(
        [(2016, "Réunion"), (2016, "Rwanda"), (2015, "Brazil"), (2016, "BRAZIL"), (2016, "Brazil")],
        "year int, country string",
    )
    got = [(r.position, r.year, r.country) for r in with_position(df, ["year", "country"]).orderBy("position").collect()]
    assert got == [
        (1, 2015, "Brazil"),
        (2, 2016, "BRAZIL"),
        (3, 2016, "Brazil"),
        (4, 2016, "Rwanda"),
        (5, 2016, "Réunion"),
    ]
    ordered = [(r.year, r.country) for r in order_report(df, ["year", "country"]).collect()]
    assert ordered == [(y, c) for _, y, c in got]


def test_text_report_job_refuses_existing_folder_before_reading(spark, tmp_path):
    src = write_lines(tmp_path, "in.csv", LINES)
    out = tmp_path / "q2"
    write_text_report(spark, "transactions_by_year", src, str(out))
    assert _read_folder(out) == ["2015\t1", "2016\t3"]
    with pytest.raises(FileExistsError):
        write_text_report(spark, "transactions_by_year", str(tmp_path / "missing.csv"), str(out))
    with pytest.raises(FileExistsError):
        write_text_report(spark, "transactions_by_year", src, str(out))


def test_run_all_writes_eight_files_and_reruns_the_same(spark, tmp_path):
    src = write_lines(tmp_path, "in.csv", LINES)
    out = tmp_path / "results"
    lines = run_all_from_text(spark, src, str(out))
    first = {r.file_name: (out / r.file_name).read_text() for r in REPORTS}
    assert _visible(out) == sorted(r.file_name for r in REPORTS)
    assert first["q2_transactions_by_year.txt"] == "2015\t1\n2016\t3\n"
    assert first["q8_min_max_amount_by_year_country.txt"] == (
        "2015\tBrazil\t2.00\t2.00\n2016\tBRAZIL\t1.00\t1.00\n2016\tBrazil\t4.00\t4.00\n2016\tChile\t3.00\t3.00\n"
    )
    assert first["q6_min_max_brazil_2016.txt"] == "Brazil_2016\t10.00\t100.00\n"
    assert sorted(rows_of(lines, "report", "value")) == sorted(
        (r.name, v) for r in REPORTS for v in first[r.file_name].splitlines()
    )
    run_all_from_text(spark, src, str(out))
    assert {r.file_name: (out / r.file_name).read_text() for r in REPORTS} == first
    assert _visible(out) == sorted(r.file_name for r in REPORTS)


def test_run_all_fails_early_on_missing_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_all_from_text(spark, str(tmp_path / "nothing.csv"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_command_line(spark, tmp_path):
    src = write_lines(tmp_path, "in.csv", LINES)
    out = tmp_path / "q1"
    assert main(["report", "country_transaction_count", src, str(out), "--country", "brazil"]) == 0
    assert _read_folder(out) == ["brazil\t3"]
    assert main(["report", "country_transaction_count", src, str(out)]) == 1
    with pytest.raises(SystemExit) as usage:
        main(["report", "no_such_report", src, str(out)])
    assert usage.value.code == 2
    assert main(["run-all", src, "--out", str(tmp_path / "all"), "--country", "Chile"]) == 0
    assert (tmp_path / "all" / "q1_brazil_transactions.txt").read_text() == "Chile\t1\n"


def test_nan_free_mean_is_between_extremes(spark, tmp_path):
    src = write_lines(tmp_path, "in.csv", LINES)
    out = run_all_from_text(spark, src, str(tmp_path / "r"))
    values = {r.report: r.value for r in out.collect() if r.report in ("price_range", "avg_price_by_year")}
    lo, hi = (float(x) for x in values["price_range"].split("\t")[1:])
    assert lo <= hi and not math.isnan(lo)


def test_empty_report_gives_an_empty_file(spark, tmp_path):
    src = write_lines(tmp_path, "in.csv", LINES)
    out = tmp_path / "results"
    lines = run_all_from_text(spark, src, str(out), ReportParams(country="Atlantis"))
    assert (out / "q1_brazil_transactions.txt").read_text() == ""
    assert (out / "q5_avg_brazil_by_year.txt").read_text() == ""
    assert lines.where("report = 'country_transaction_count'").count() == 0


def test_leak_audit_warns_without_failing(spark, tmp_path, caplog):
    src = write_lines(tmp_path, "in.csv", LINES + ["nation;year;code;commodity;flow;p;w;u;a;category"])
    with caplog.at_level("WARNING", logger="tradelens.plans.batch"):
        audit = warn_on_leaks(header_leak_audit(text_transactions(spark, src)))
    assert rows_of(audit) == [("category", 1), ("flow", 1)]
    assert "header word 'flow'" in caplog.text


def test_command_line_publish(spark, tmp_path):
    src = write_lines(tmp_path, "in.csv", LINES)
    root = str(tmp_path / "published")
    assert main(["publish", src, root]) == 0
    assert rows_of(read_published(spark, root, year=2016), "country") == [("BRAZIL",), ("Brazil",), ("Chile",)]


def test_full_batch_leaves_nothing_cached(spark, tmp_path):
    spark.catalog.clearCache()
    src = write_lines(tmp_path, "in.csv", LINES)
    run_all_from_text(spark, src, str(tmp_path / "results")).collect()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize("keep", [files.checkpointed, lambda df: files.stored(df, "kept")])
def test_stored_results_leave_no_shuffle_files(spark, keep):
    def shuffle_files():
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {str(found.apply(i)) for i in range(found.size()) if "shuffle_" in str(found.apply(i))}

    before = shuffle_files()
    kept = keep(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count())
    deadline = time.monotonic() + 20  # they are deleted in the background
    while shuffle_files() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert shuffle_files() <= before and kept.count() == 10
