"""Serve batches of drilldown requests, in a single pass over the facets or through the saved-count cache."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, isnull, lit, posexplode, struct, when

from snapledger.operators.filter_sets import (
    canonicalize_filter_set,
    build_prefix_filter_sets,
)
from snapledger.operators.filters import Filter
from snapledger.operators.joins import join_lookup
from snapledger.operators.lanes import add_row_numbers
from snapledger.operators.requests import (
    explode_drilldown_steps,
    with_final_filter_sets,
    parse_drilldown_requests,
    get_request_errors,
    find_unknown_parameters,
)
from snapledger.operators.rows import first_per_key, max_id_subquery
from snapledger.plans.drilldown.funnels import WORKING_AGE_DEMOCRATIC_WOMEN
from snapledger.plans.drilldown.serving import with_serving_counts
from snapledger.sources.ledger import Draft, Tables, open_for_update
from snapledger.sources.scratch import stage

_REQUEST_ORDER = ("requested_at", "request_id")


def _load_drilldown_requests(tables: Tables) -> DataFrame:
    return parse_drilldown_requests(
        tables.read("web_requests").filter("page IN ('drilldown', 'sample')")
    )


def _get_request_problems(requests: DataFrame) -> DataFrame:
    return get_request_errors(requests).unionByName(find_unknown_parameters(requests))


def drilldown_requests(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return the count after each step of every drilldown request; invalid requests get only a null total.

    Invalid requests and unknown parameters are written to ``drilldown_request_problems``.
    """
    ledger = open_for_update(spark, data_dir, ledger_dir)
    requests = _load_drilldown_requests(ledger)
    ledger.replace("drilldown_request_problems", _get_request_problems(requests))
    return with_serving_counts(ledger, stage(explode_drilldown_steps(requests))).drop(
        "qs_filters"
    )


def _read_through_count_cache(
    draft: Draft, requests: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add ``origin`` and ``voter_count`` to requests with a canonical filter set, computing and saving cache misses.

    If there are no misses, no voters are counted and nothing is written.
    """
    requests = stage(requests)
    saved_counts = draft.read("saved_counts")
    cached = saved_counts.select(
        canonicalize_filter_set("qs_filters").alias("qs_filters"), "voter_count"
    )
    first_requests = first_per_key(
        requests.select("qs_filters", *order_by), ["qs_filters"], order_by
    )
    misses = stage(first_requests.join(cached, "qs_filters", "left_anti"))
    if not misses.isEmpty():
        misses = stage(
            with_serving_counts(draft, add_row_numbers(misses, order_by, "place"))
        )
        stays_current = draft.is_current("saved_counts") or not draft.has(
            "saved_counts"
        )
        draft.append(
            "saved_counts",
            misses.withColumn(
                "saved_id", max_id_subquery(saved_counts, "saved_id") + col("place")
            ),
        )
        if stays_current:
            draft.mark_current("saved_counts")

    computed = misses.withColumn("computed_for", struct(*order_by)).drop(
        *order_by, "place"
    )
    results = join_lookup(
        requests, cached.unionByName(computed, allowMissingColumns=True), "qs_filters"
    )
    origin = when(isnull("computed_for"), "saved").when(
        col("computed_for") == struct(*order_by), "computed"
    )
    return results.withColumn("origin", origin.otherwise("reused"))


def saved_counts_read_through(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Serve each request's final count from the saved-count cache, even if stale, computing and saving misses.

    ``origin`` is ``saved`` for a cache hit, ``computed`` for the first request with a new filter set, and ``reused``
    for later requests with that set.
    """
    with open_for_update(spark, data_dir, ledger_dir).transaction() as draft:
        requests = with_final_filter_sets(_load_drilldown_requests(draft)).select(
            "qs_filters", *_REQUEST_ORDER
        )
        return _read_through_count_cache(draft, requests, _REQUEST_ORDER).select(
            "request_id", "origin", "voter_count"
        )


def drilldown_cached_steps(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Serve the total and the count after each filter of every valid request through the saved-count cache.

    Stale counts are still served, so counts may increase along a chain. See `saved_counts_read_through` for
    ``origin``. Invalid requests return no rows and are written to ``drilldown_request_problems``.
    """
    with open_for_update(spark, data_dir, ledger_dir).transaction() as draft:
        requests = _load_drilldown_requests(draft)
        draft.replace("drilldown_request_problems", _get_request_problems(requests))
        steps = explode_drilldown_steps(
            requests.filter("refusal IS NULL"), "requested_at"
        )
        results = _read_through_count_cache(draft, steps, [*_REQUEST_ORDER, "step"])
    return results.select("request_id", "step", "field", "origin", "voter_count")


def drilldown_cached_funnel(
    spark: SparkSession,
    data_dir: str,
    ledger_dir: str | None = None,
    filters: Sequence[Filter] = WORKING_AGE_DEMOCRATIC_WOMEN,
) -> DataFrame:
    """Serve a single filter chain through the saved-count cache, as `drilldown_cached_steps` does for web requests.

    The chain must be expressible as a web request: each facet at most once, with a single value, a list of races or
    ethnicities, or an age range.
    """
    steps = arrays_zip(
        lit(["", *(step.field for step in filters)]).alias("field"),
        lit(build_prefix_filter_sets(filters)).alias("set"),
    )
    requests = spark.range(1).select(posexplode(steps).alias("step", "of"))
    requests = requests.select(
        "step", "of.field", canonicalize_filter_set("of.set").alias("qs_filters")
    )
    with open_for_update(spark, data_dir, ledger_dir).transaction() as draft:
        return _read_through_count_cache(draft, requests, ["step"]).select(
            "step", "field", "origin", "voter_count"
        )
