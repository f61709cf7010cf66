"""Derive request results, page plans and typed ticks from the request log.

A *request* is keyed by run, symbol, stage and page. Its *result* is its first valid attempt: status
200 and a well-formed JSON object with a non-negative ``total`` (probe) or a ``data`` array (page).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.defaults import PAGE_SIZE
from tickloom.functions import bodies
from tickloom.functions.numbers import div, or_zero, sum_where
from tickloom.operators.conform import accepted, conform_ticks, union_by_name
from tickloom.operators.skew import SkewedGroups
from tickloom.operators.tuning import hash_repartition, evaluate_once
from tickloom.schemas import OK, PAGE, PROBE, REQUEST_KEY, SNAPSHOT_KEY, TICK_COLUMNS

PAGE_KEY = (*SNAPSHOT_KEY, "page")

_PAGES_PER_BLOCK = 4096


def filter_ok_responses(responses: DataFrame) -> DataFrame:
    """Return the attempts with status 200."""
    return responses.filter(F.col("status") == 200)


def filter_ok_attempts(responses: DataFrame, stage: str) -> DataFrame:
    """Return the attempts with status 200 for the given stage."""
    return filter_ok_responses(responses).filter(F.col("stage") == stage)


def with_validation(responses: DataFrame) -> DataFrame:
    """Add a ``judgement`` struct with the probe ``total`` and the validity flag ``good``.

    Functions in this module read it instead of the body, so persisting it avoids revalidation.
    """
    stage, total = F.col("stage"), F.col("_total")
    parsed = evaluate_once(
        responses,
        _total=F.when(stage == PROBE, bodies.probe_total()),
        _good_page=(stage == PAGE) & bodies.is_good_page(),
    )
    is_valid = F.col("_good_page") | total.isNotNull()
    validation = F.struct(total.alias("total"), is_valid.alias("good"))
    return parsed.withColumn("judgement", validation).drop("_total", "_good_page")


def _has_validation(responses: DataFrame) -> bool:
    return "judgement" in responses.columns


def get_probe_results(responses: DataFrame) -> DataFrame:
    """Return ``total`` for each probed run and symbol; null if the probe has no valid response."""
    probes = responses.filter(F.col("stage") == PROBE)
    if _has_validation(responses):
        parsed = probes.select(*SNAPSHOT_KEY, "attempt_id", "judgement.total")
    else:
        attempts = probes.select(*SNAPSHOT_KEY, "attempt_id", "status", "body")
        parsed = evaluate_once(attempts, total=bodies.probe_total())
    valid_attempt_id = F.when(F.isnotnull("total"), F.col("attempt_id"))
    return parsed.groupBy(*SNAPSHOT_KEY).agg(
        F.min_by("total", valid_attempt_id).alias("total")
    )


def get_page_results(responses: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the ``body`` of the first valid attempt for each page request.

    Spark keeps one attempt per request and task before the shuffle, so duplicates add no traffic.
    Bodies that were validated at fetch time are not parsed again.
    """
    is_valid = (
        F.col("judgement.good") if _has_validation(responses) else bodies.is_good_page()
    )
    if "outcome" in responses.columns:
        is_valid = F.coalesce(F.col("outcome") == OK, is_valid)
    attempt_rank = F.row_number().over(
        Window.partitionBy(*PAGE_KEY).orderBy("attempt_id")
    )
    return (
        filter_ok_attempts(responses, PAGE)
        .filter(is_valid)
        .withColumn("attempt", attempt_rank)
        .filter(F.col("attempt") == 1)
        .select(*PAGE_KEY, "body", *extra_columns)
    )


def filter_active_symbols(probes: DataFrame) -> DataFrame:
    """Return the probe results that report at least one trade."""
    return probes.filter(F.col("total") > 0)


def last_page(total: Column, page_size: int = PAGE_SIZE) -> Column:
    """Return the index of the last page to request.

    If ``total`` is a multiple of ``page_size``, it is empty unless trades arrive after the probe.
    """
    return div(total, page_size)


def plan_pages(probes: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Build one request per page of each active symbol, with its ``expected_rows``."""
    max_page = last_page(F.col("total"), page_size)
    block = F.col("block")
    # Explode in two steps to distribute the work, however large the reported total is.
    blocks = F.sequence(F.lit(0), max_page, F.lit(_PAGES_PER_BLOCK))
    pages = F.sequence(block, F.least(block + (_PAGES_PER_BLOCK - 1), max_page))
    remaining = F.col("total") - F.col("page") * page_size
    return (
        hash_repartition(
            filter_active_symbols(probes).withColumn("block", F.explode(blocks)),
            "symbol",
            "block",
        )
        .withColumn("page", F.explode(pages))
        .select(
            *SNAPSHOT_KEY,
            F.lit(PAGE).alias("stage"),
            F.col("page").cast("int"),
            F.least(remaining, F.lit(page_size)).cast("int").alias("expected_rows"),
        )
    )


def build_probe_requests(symbols: DataFrame) -> DataFrame:
    """Build one probe request per run and symbol."""
    return symbols.select(
        *SNAPSHOT_KEY, F.lit(PROBE).alias("stage"), F.lit(0).alias("page")
    )


def flatten_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Explode each page's ``data`` array into one conformed tick per element.

    ``pos`` is the position within the page and ``row_pos`` the position within the snapshot.
    ``raw`` holds the JSON text of an invalid element.
    """
    elements = pages.select("*", F.posexplode(bodies.page_ticks()).alias("pos", "sent"))
    return (
        conform_ticks(elements)
        .withColumns(
            {
                "row_pos": F.col("page").cast("bigint") * page_size + F.col("pos"),
                "raw": F.when(F.isnotnull("fault"), bodies.page_element()),
            }
        )
        .drop("body")
    )


def extract_ticks(responses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Extract conformed ticks, valid or not, from all page results in a request log."""
    return flatten_pages(get_page_results(responses), page_size)


def assign_row_positions(ticks: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Filter flattened ticks to valid rows and renumber ``row_pos`` by page and position."""
    groups = SkewedGroups.measure(ticks, SNAPSHOT_KEY)
    return groups.scan(
        accepted(ticks).drop("row_pos"),
        order_by=["page", "pos"],
        slice_by=groups.blocks(F.col("page"), page_size),
        number="row_pos",
    )


def _explode_valid_pages(responses: DataFrame) -> DataFrame:
    """Explode pages into conformed ticks for counting.

    ``opener`` flags the first row of each page. An empty page yields a single invalid row.
    """
    elements = (
        evaluate_once(responses, ticks=bodies.page_ticks())
        .filter(F.isnotnull("ticks"))
        .select("*", F.posexplode_outer("ticks").alias("pos", "sent"))
    )
    return conform_ticks(elements).withColumn("opener", or_zero("pos") == 0)


def count_valid_rows_per_page(responses: DataFrame) -> DataFrame:
    """Count valid ticks per page result as ``n_rows``. Only counts are shuffled, never bodies."""
    attempts = filter_ok_attempts(responses, PAGE).select(
        *PAGE_KEY, "attempt_id", "body"
    )
    # Duplicate log rows inflate the count, so divide by the number of copies.
    return (
        _explode_valid_pages(attempts)
        .groupBy(*PAGE_KEY, "attempt_id")
        .agg(div(F.count_if(F.isnull("fault")), F.count_if("opener")).alias("n_rows"))
        .groupBy(*PAGE_KEY)
        .agg(F.min_by("n_rows", "attempt_id").alias("n_rows"))
    )


def count_rows_per_symbol(responses: DataFrame) -> DataFrame:
    """Return reported and collected trade counts and the outcome per probed run and symbol."""
    total = F.col("total")
    outcome = (
        F.when(total.isNull(), "failed")
        .when(total == 0, "empty")
        .when(F.col("n_rows") < total, "incomplete")
        .otherwise("crawled")
    )
    probes = get_probe_results(responses).withColumn("probed", F.lit(True))
    return (
        union_by_name(probes, count_valid_rows_per_page(responses))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.max(total).alias("total"),
            F.sum(or_zero("n_rows")).alias("n_rows"),
            F.bool_or("probed").alias("probed"),
        )
        .filter("probed")
        .select(*SNAPSHOT_KEY, "total", "n_rows", outcome.alias("outcome"))
    )


def validate_attempts(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with the probe ``total`` and the validity flag ``good``."""
    validated = responses if _has_validation(responses) else with_validation(responses)
    return validated.select("*", "judgement.*").drop("judgement", "body")


def open_requests(
    listings: DataFrame, responses: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return listed symbols' requests that lack a result, with attempt count and last status."""
    payload_column = "judgement" if _has_validation(responses) else "body"
    attempts = responses.select(*REQUEST_KEY, "attempt_id", "status", payload_column)
    history = (
        validate_attempts(attempts)
        .distinct()
        .groupBy(*REQUEST_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("status", "attempt_id").alias("last_status"),
            F.count_if("good").alias("answers"),
        )
    )
    totals = get_probe_results(responses).join(
        listings, list(SNAPSHOT_KEY), "left_semi"
    )
    pages = plan_pages(totals, page_size)
    return (
        build_probe_requests(listings)
        .union(pages.select(*REQUEST_KEY))
        .join(history, list(REQUEST_KEY), "left")
        .filter(or_zero("answers") == 0)
        .select(*REQUEST_KEY, or_zero("attempts"), "last_status")
    )


def page_drift(responses: DataFrame) -> DataFrame:
    """Measure pagination drift from trades arriving mid-fetch, for each multi-page snapshot."""
    page_results = evaluate_once(
        get_page_results(responses), total=bodies.parse_total()
    )
    is_valid = F.col("valid")
    return (
        _explode_valid_pages(page_results)
        .groupBy(*SNAPSHOT_KEY, *TICK_COLUMNS, F.isnull("fault").alias("valid"))
        .agg(
            F.count_if("opener").alias("pages"),
            F.min("total").alias("least"),
            F.max("total").alias("greatest"),
            F.count("*").alias("copies"),
            (F.min("page") < F.max("page")).alias("moved"),
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.sum("pages").alias("n_pages"),
            (F.max("greatest") - F.min("least")).alias("total_drift"),
            sum_where(is_valid, F.col("copies")).alias("n_rows"),
            F.count_if(is_valid).alias("n_distinct"),
            F.count_if(is_valid & F.col("moved")).alias("n_on_several_pages"),
        )
        .filter(F.col("n_pages") > 1)
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Report the field names and JSON types observed in each run's ticks."""
    # Nearly all ticks share a few schemas, so count per schema before exploding into fields.
    schema_counts = (
        get_page_results(responses)
        .select("run_ts", F.inline(bodies.parse_page_records()))
        .groupBy("run_ts", "fields", "kinds")
        .agg(F.count("*").alias("n_ticks"))
    )
    later_fields = F.slice("fields", F.col("index") + 2, F.size("fields"))
    # A null sentinel field is appended to each object, so its count is the run's object count.
    field_counts = (
        schema_counts.select(
            "*", F.posexplode(F.array_append("fields", None)).alias("index", "field")
        )
        .filter(F.isnull("field") | ~F.array_contains(later_fields, F.col("field")))
        .groupBy("run_ts", "field", F.get("kinds", "index").alias("json_type"))
        .agg(F.sum("n_ticks").alias("n_ticks"))
    )
    sentinel_count = F.when(F.isnull("field"), F.col("n_ticks"))
    n_objects = F.sum(sentinel_count).over(Window.partitionBy("run_ts"))
    n_present = F.sum("n_ticks").over(Window.partitionBy("run_ts", "field"))
    return (
        field_counts.withColumn("n_absent", n_objects - n_present)
        .filter(F.isnotnull("field"))
        .withColumn("declared", F.col("field").isin(*TICK_COLUMNS))
    )
