"""Entity resolution for speakers.

Officers with the same name at different companies are different people. Two tickers resolve to one company if a
call is filed under both, or if the same two officers appear together under both, as happens after a ticker change.

Analysts cover multiple companies. Appearances of an analyst's name resolve to one person when they are transitively
linked by a shared company or job title. Those without any title are assigned to the person of that name who covers
the most companies. Operators with the same name resolve to one person.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    nullif,
    struct,
    substring_index,
    try_divide,
    when,
)

from callpulse.functions.scores import (
    finite_or_null,
    finalize_score_stats,
    merge_partial_stats,
    partial_score_stats,
)
from callpulse.functions.text import normalize_ticker
from callpulse.operators.dedup import select_earliest_copies
from callpulse.operators.graph import connected_components
from callpulse.operators.joins import join_lookup
from callpulse.operators.pairs import tiled_self_join
from callpulse.plans.calls.baseline import COMPANY_LABELS
from callpulse.plans.calls.names import (
    canonicalize_names,
    normalize_name,
    normalize_title,
)
from callpulse.schema import COUNT_COL, STDDEV_COL, MEAN_COL, SCORE_COL
from callpulse.sources.workspace import materialize

OFFICER = "officer"
ANALYST = "analyst"

# The passage labels that indicate each role.
ROLE_LABELS = {
    OFFICER: COMPANY_LABELS,
    ANALYST: ("question",),
    "operator": ("operator",),
}


def _aggregate_appearances(utterances: DataFrame) -> DataFrame:
    """Return one row per call, ticker and speaker spelling. `place` is the normalized ticker, or else the call ID."""
    passages = select_earliest_copies(
        utterances.dropna(subset="speaker"),
        ["id", "ticker", "label", "speaker", "title", SCORE_COL],
    )
    return (
        passages.groupBy("id", "ticker", "speaker")
        .agg(
            count("*").alias("passage_count"),
            *(
                count_if(col("label").isin(*labels)).alias(role)
                for role, labels in ROLE_LABELS.items()
            ),
            *partial_score_stats(finite_or_null()),
            F.min(normalize_title()).alias("title"),
        )
        .withColumn(
            "place", coalesce(normalize_ticker(), concat_ws(" ", lit("call"), "id"))
        )
    )


def _infer_roles(aliases: DataFrame) -> DataFrame:
    """Return the most frequent `role` per name and `place`, breaking ties by the name's overall role counts."""
    overall_counts = aliases.groupBy("name").agg(
        *(F.sum(role).alias(f"{role}_anywhere") for role in ROLE_LABELS)
    )
    place_counts = aliases.groupBy("name", "place").agg(
        *(F.sum(role).alias(role) for role in ROLE_LABELS)
    )
    votes = (
        struct(
            array(role, f"{role}_anywhere", lit(int(role == OFFICER))),
            lit(role).alias("role"),
        )
        for role in ROLE_LABELS
    )
    return join_lookup(place_counts, overall_counts, ["name"]).select(
        "name", "place", greatest(*votes)["role"].alias("role")
    )


def _build_speaker_aliases(appearances: DataFrame) -> DataFrame:
    """Return one row per speaker spelling and `place`, with its canonical `name` and inferred `role`."""
    spellings = materialize(
        appearances.groupBy("speaker", "place")
        .agg(
            *(F.sum(name).alias(name) for name in ("passage_count", *ROLE_LABELS)),
            *merge_partial_stats(),
        )
        .withColumn("name", normalize_name("speaker"))
    )
    aliases = canonicalize_names(spellings)
    return join_lookup(
        aliases.drop(*ROLE_LABELS), _infer_roles(aliases), ["name", "place"]
    )


def _resolve_companies(officers: DataFrame) -> DataFrame:
    """Given `(id, name, place)` rows, return the `company` of each place sharing a call or two officers with another.

    Only names that appear at multiple places can link them, so the self-join is limited to those officers.
    """
    multi_place_names = (
        officers.groupBy("name")
        .agg((F.min("place") != F.max("place")).alias("travels"))
        .filter("travels")
    )
    shared_officers = materialize(
        join_lookup(officers, multi_place_names, ["name"], "left_semi")
    )
    officer_pairs = tiled_self_join(shared_officers, ["id", "place"], "name").filter(
        "name_a < name_b"
    )
    attributes = officer_pairs.select(
        "place", concat_ws("&", "name_a", "name_b")
    ).union(officers.selectExpr("place", "string(id)"))
    return _link_by_shared_attributes(attributes.toDF("a", "clue")).toDF(
        "place", "company"
    )


def _link_by_shared_attributes(attributes: DataFrame) -> DataFrame:
    """Map each node `a` that shares a `clue` attribute with another to the lowest node in its connected component."""
    attributes = materialize(attributes.distinct())
    edges = join_lookup(
        attributes, attributes.groupBy("clue").agg(F.min("a").alias("b")), ["clue"]
    ).filter("a != b")
    return materialize(
        connected_components(edges.select("a", "b").distinct()).drop("size")
    )


def _disambiguate_analysts(analysts: DataFrame) -> DataFrame:
    """Given `(name, company, title)` rows, return `desk`, the lowest linked title, to separate same-name analysts."""
    title_key = concat("name", lit("/"), "title")
    components = _link_by_shared_attributes(
        analysts.dropna().select(
            title_key.alias("a"), struct("name", "company").alias("clue")
        )
    )
    nodes = analysts.groupBy("name", "company").agg(F.min(title_key).alias("node"))
    desk = substring_index(coalesce("component", "node"), "/", -1).alias("desk")
    desks = materialize(
        join_lookup(nodes, components, ["node"], "left").select("name", "company", desk)
    )
    company_counts = desks.dropna().groupBy("name", "desk").count()
    default_desks = company_counts.groupBy("name").agg(
        F.max(struct("count", "desk"))["desk"].alias("widest")
    )
    with_default = join_lookup(desks, default_desks, ["name"], "left")
    return with_default.select(
        "name", "company", coalesce("desk", "widest").alias("desk")
    )


def _assign_person_ids(aliases: DataFrame, desks: DataFrame) -> DataFrame:
    """Return each alias's `person_id` and `role`, with that person's most frequent spelling and baseline."""
    role = col("role")
    desk = when(role == ANALYST, nullif("desk", role))
    scope = when(role == OFFICER, col("company")).otherwise(concat_ws(": ", role, desk))
    with_desks = join_lookup(aliases, desks, ["name", "company"], "left")
    resolved = materialize(
        with_desks.withColumn("person_id", concat("name", lit("@"), scope))
    )
    people = (
        resolved.groupBy("person_id", "speaker")
        .agg(F.sum("passage_count").alias("uses"), *merge_partial_stats())
        .groupBy("person_id")
        .agg(
            F.min(struct(-col("uses"), "speaker"))["speaker"].alias("person_name"),
            *merge_partial_stats(),
        )
        .select("person_id", "person_name", *finalize_score_stats())
        .withColumnsRenamed(
            {
                COUNT_COL: "baseline_count",
                MEAN_COL: "baseline_mean",
                STDDEV_COL: "baseline_std",
            }
        )
    )
    return join_lookup(
        resolved.select("speaker", "place", "role", "person_id"), people, ["person_id"]
    )


def resolve_speaker_identities(utterances: DataFrame) -> DataFrame:
    """Resolve each `(id, ticker, speaker)` to a `person_id`, most frequent spelling, role and all-time baseline."""
    alias_keys = ["speaker", "place"]
    appearances = materialize(_aggregate_appearances(utterances))
    aliases = materialize(_build_speaker_aliases(appearances))

    def select_role_appearances(
        role: str, candidates: DataFrame, *columns: str
    ) -> DataFrame:
        role_aliases = candidates.filter((col("role") == role) & (col("name") != ""))
        role_appearances = join_lookup(
            appearances.select("id", "title", *alias_keys), role_aliases, alias_keys
        )
        return materialize(role_appearances.select(*columns).distinct())

    companies = _resolve_companies(
        select_role_appearances(OFFICER, aliases, "id", "name", "place").dropna()
    )
    aliases = join_lookup(aliases, companies, ["place"], "left").withColumn(
        "company", coalesce("company", "place")
    )
    aliases = materialize(aliases)
    desks = materialize(
        _disambiguate_analysts(
            select_role_appearances(ANALYST, aliases, "name", "company", "title")
        )
    )
    people = materialize(_assign_person_ids(aliases, desks))
    return join_lookup(appearances, people, alias_keys).select(
        *(
            "id",
            "ticker",
            "speaker",
            "person_id",
            "person_name",
            "role",
            "passage_count",
        ),
        try_divide("score_sum", COUNT_COL).alias("mean_score"),
        *("baseline_count", "baseline_mean", "baseline_std"),
    )
