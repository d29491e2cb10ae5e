"""Voter turnout and removal risk models. Each run appends its evaluation metrics to ``model_quality``."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    datediff,
    expr,
    lit,
    some,
)

from snapledger.functions.text import null_if_empty
from snapledger.functions.times import utc_year
from snapledger.operators.facets import derive_facet, get_source_fields
from snapledger.operators.replay import last_field_value, with_field_updates
from snapledger.operators.scoring import evaluate_test_fold, score_voters
from snapledger.plans.drilldown.serving import get_current_facets
from snapledger.sources.ledger import Ledger, open_for_update

_VOTING_FEATURES = {
    "votes": "ln(1 + nvl(vote_count, 0))",
    "recent_votes": "ln(1 + nvl(recent_count, 0))",
    "years_since_vote": "nvl(string(least(idle_days DIV 365, 6)), 'never')",
}
_AGE_BAND_SQL = (
    "CASE WHEN age BETWEEN 16 AND 110 THEN string(age DIV 10) ELSE 'unknown' END"
)


def _aggregate_voting_history(history: DataFrame, cutoff_date: Column) -> DataFrame:
    """Compute voting frequency and recency per ``ncid`` from the votes before the cutoff date."""
    votes = (
        history.select("ncid", datediff(cutoff_date, "election_lbl").alias("days_ago"))
        .filter("days_ago > 0")
        .distinct()
    )
    return votes.groupBy("ncid").agg(
        expr("count(*) AS vote_count"),
        expr("count_if(days_ago <= 3 * 365) AS recent_count"),
        expr("min(days_ago) AS idle_days"),
    )


def _score_and_report(
    ledger: Ledger,
    model_name: str,
    voters: DataFrame,
    label_column: str,
    features: dict[str, str],
) -> DataFrame:
    examples = voters.selectExpr(
        "ncid", label_column, *(f"{sql} AS {name}" for name, sql in features.items())
    )
    scores = score_voters(examples, label_column, list(features))
    with ledger.transaction() as draft:
        metrics = evaluate_test_fold(scores, label_column)
        draft.append(
            "model_quality",
            metrics.withColumns(
                {"model": lit(model_name), "fitted_at": current_timestamp()}
            ),
        )
    return scores


def turnout_model(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Score how likely each voter was to vote in the latest election, using only facets and earlier votes."""
    ledger = open_for_update(spark, data_dir, ledger_dir)
    history = ledger.read("voter_history")
    election_date = lit(history.agg(F.max("election_lbl")).first()[0]).cast("date")
    turnout = (
        history.filter(col("election_lbl") == election_date)
        .selectExpr("ncid", "true AS voted")
        .distinct()
    )
    voters = (
        get_current_facets(ledger)
        .join(turnout, "ncid", "left")
        .join(_aggregate_voting_history(history, election_date), "ncid", "left")
        .fillna({"voted": False})
    )
    categorical_features = {
        facet: f"nvl({facet}, '')"
        for facet in ("status_cd", "party_cd", "gender_code", "race_ethnicity_code")
    }
    return _score_and_report(
        ledger,
        "turnout",
        voters,
        "voted",
        {"age_band": _AGE_BAND_SQL, **categorical_features, **_VOTING_FEATURES},
    )


def removal_risk_model(
    spark: SparkSession,
    data_dir: str,
    ledger_dir: str | None = None,
    cutoff: datetime = datetime(2017, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Score how likely each voter who was active or inactive at the cutoff was to be removed afterwards.

    Features use only the changes and votes from before the cutoff.
    """
    ledger = open_for_update(spark, data_dir, ledger_dir)
    facets = ("status_cd", "party_cd", "age")
    changes = with_field_updates(
        ledger.read("voter_changes"),
        **{field: field for field in get_source_fields(*facets)},
    )
    is_before_cutoff = col("snapshot_dt") < cutoff
    voter_summaries = changes.groupBy("ncid").agg(
        *(
            derive_facet(
                f,
                lambda field: null_if_empty(last_field_value(field, is_before_cutoff)),
            ).alias(f)
            for f in facets
        ),
        utc_year(F.min("snapshot_dt")).alias("first_seen"),
        count_if(
            is_before_cutoff & expr("op_code = 'M' AND status_cd IS NOT NULL")
        ).alias("status_changes"),
        some(~is_before_cutoff & expr("status_cd.value <=> 'R'")).alias("removed"),
    )
    cutoff_date = lit(cutoff.astimezone(UTC).date())
    voters = voter_summaries.filter("status_cd IN ('A', 'I')").join(
        _aggregate_voting_history(ledger.read("voter_history"), cutoff_date),
        "ncid",
        "left",
    )
    features = {
        "status": "status_cd",
        "party": "nvl(party_cd, '')",
        "age_band": _AGE_BAND_SQL,
        "first_year": "string(first_seen)",
        "restlessness": "ln(1 + status_changes)",
    }
    return _score_and_report(
        ledger, "removal_risk", voters, "removed", features | _VOTING_FEATURES
    )
