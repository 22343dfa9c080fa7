"""Helpers for building small test corpora. All words and texts are synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi nu pe ra si to vu we bé çi dö fa go".split()

# Names that operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = (
    "count size tokens cell tile group digest text_id first_id copies found spans words row label statistics "
    "fields range _salt _0 _lookup_digest a.b"
).split()


def words(rng: Random, count: int, syllables: list[str] = SYLLABLES) -> list[str]:
    """Generate `count` random words. Duplicates are rare."""
    return ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(count)]


def generate_text(rng: Random, count: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate a text of `count` random words separated by spaces."""
    return " ".join(words(rng, count, syllables))


def apply_random_edits(rng: Random, original: list[str], num_edits: int) -> list[str]:
    """Return a copy of the words with `num_edits` substitutions, deletions or insertions at distinct positions."""
    result = list(original)
    for position in sorted(rng.sample(range(len(original)), num_edits), reverse=True):
        removed, added = rng.choice([(1, 1), (1, 0), (0, 1)])
        result[position : position + removed] = words(rng, added)
    return result


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a `(doc_id, text)` DataFrame with two partitions. IDs start at 0 unless `ids` is given."""
    texts = pa.array(list(texts), pa.string())
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": doc_ids, "text": texts})
    ).repartition(2)


def labels(
    spark: SparkSession, values: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    """Create a `(doc_id, label)` DataFrame."""
    rows = [{"doc_id": doc_id, "label": label} for doc_id, label in values]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            rows, pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
        )
    )


def with_conflicting_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and stale `output_columns`, each holding its own name as a literal."""
    return docs.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def conflicting_columns_preserved(rows: list[dict], *output_columns: str) -> bool:
    """Return whether the columns added by `with_conflicting_columns` are unchanged, ignoring `output_columns`."""
    return all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in output_columns
    )


def collect_sorted_rows(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, sorted by `doc_id` (nulls last) and then by `text`."""
    rows = df.toArrow().to_pylist()
    return sorted(
        rows,
        key=lambda row: (row["doc_id"] is None, row["doc_id"], row.get("text") or ""),
    )
