"""Boundary tests for symbol file parsing, batch assignment and page planning."""

from tests.support import RUN_TS, at, make_df, values
from tickloom.operators import responses, symbol_lists
from tickloom.schemas import SYMBOL_LINES_SCHEMA, WATCHLIST_RESPONSES_SCHEMA
from tickloom.sources.symbol_file import read_symbol_file

PROBE_SCHEMA = "run_ts timestamp_ntz, symbol string, total bigint"


def read_file_entries(spark, path):
    entries = symbol_lists.symbols_from_text(read_symbol_file(spark, str(path), RUN_TS))
    return values(entries, "pos", "symbol")


def test_symbol_file_preserves_order_blank_lines_and_duplicates(spark, tmp_path):
    path = tmp_path / "symbols.txt"
    path.write_bytes("BBB\r\n\n\tAAA\N{NO-BREAK SPACE}\nb c\nBBB".encode())
    assert read_file_entries(spark, path) == list(
        enumerate(["BBB", "", "AAA", "b c", "BBB"])
    )


def test_symbol_file_preserves_byte_order_mark(spark, tmp_path):
    path = tmp_path / "symbols.txt"
    path.write_text("AAA\nBBB", encoding="utf-8-sig")
    assert read_file_entries(spark, path) == [(0, "\N{BYTE ORDER MARK}AAA"), (1, "BBB")]


def test_symbol_file_preserves_order_across_input_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "64",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = [f"S{n}" for n in range(100)] + [""] * 200 + ["LAST"]
    path = tmp_path / "symbols.txt"
    path.write_text("\n".join(lines) + "\n")
    assert read_file_entries(spark, path) == list(enumerate(lines))


def test_only_last_batch_is_partial(spark):
    sizes = {at(3): 0, at(4): 50, at(5): 51, at(6): 101}
    rows = [
        {"run_ts": run_ts, "line_no": n, "line": f"S{n}" if n < size else "not safe"}
        for run_ts, size in sizes.items()
        for n in range(size + 1)
    ]
    sources = make_df(spark, [], WATCHLIST_RESPONSES_SCHEMA), make_df(
        spark, rows, SYMBOL_LINES_SCHEMA
    )
    assert values(symbol_lists.compute_universe_size(*sources), "n_batches") == [
        0,
        1,
        2,
        3,
    ]
    batches = (
        symbol_lists.assign_batches(*sources).groupBy("run_ts", "batch_id").count()
    )
    assert [size for _, _, size in values(batches)] == [50, 50, 1, 50, 50, 1]


def test_planned_page_rows_sum_to_reported_total(spark):
    page_counts = {
        1: 1,
        99: 1,
        100: 2,
        101: 2,
        200: 3,
        409_600: 4097,
        1_000_001: 10_001,
    }
    probes = [
        {"run_ts": RUN_TS, "symbol": f"T{total}", "total": total}
        for total in [None, 0, *page_counts]
    ]
    plan = responses.plan_pages(make_df(spark, probes, PROBE_SCHEMA)).distinct()
    summary = plan.groupBy("symbol").agg(
        {"expected_rows": "sum", "page": "max", "*": "count"}
    )
    actual = values(summary, "sum(expected_rows)", "count(1)", "max(page)")
    assert actual == [(total, count, count - 1) for total, count in page_counts.items()]
