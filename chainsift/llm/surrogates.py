"""Pseudonymize personal data (PII) with realistic, keyed surrogate values, using only Spark SQL.

Each entity maps to one surrogate across the corpus, however its mentions are spelled, which preserves referential
integrity. Distinct entities get distinct surrogates, and generated surrogates never collide with real values found
in the corpus. Surrogates preserve the original's kind, script and format, as well as gender for names.

Anyone with the key can test guesses of the original values. It appears in query plans, so protect Spark's logs too.
"""

from __future__ import annotations

import hmac
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    lit,
    min_by,
    posexplode_outer,
    regexp_extract_all,
    repeat,
    reverse,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from chainsift.errors import InvalidSettingsError
from chainsift.functions.literals import literal_map
from chainsift.functions.reuse import bind_once
from chainsift.llm import entities
from chainsift.llm.names import GIVEN_NAMES
from chainsift.operators.skew import lookup_join
from chainsift.session import checkpoint

# Number of candidate surrogates generated per unassigned entity in each pass.
_ATTEMPTS_PER_PASS = 4
# After this many collisions the format's value space is nearly exhausted, so each further attempt adds a character.
_FORMAT_PRESERVING_ATTEMPTS = 16


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Replace PII in `text` with surrogates and add or overwrite `n_replaced`, keeping all rows and columns.

    Detects emails, phone, card, account and social security numbers, street and IP addresses, access keys, and names
    that follow a title or start with a known given name. Each word of a detected name is replaced throughout its
    document. Null texts and texts without PII are unchanged. Rows with a null id and duplicate rows are processed
    like any other. The result depends only on the key and the set of entities in the corpus.
    """
    if not key:
        raise InvalidSettingsError("surrogates need a key")
    row_key = struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("digest")
    )
    keyed_docs = documents.select(
        row_key.alias("row"),
        col("text").cast("string").alias("text"),
        struct("*").alias("columns"),
    ).withColumn("columns", col("columns").withField("text", lit("")))
    mentions = checkpoint(_extract_mentions(keyed_docs))
    surrogates = assign_surrogates(mentions.select("kind", "value"), key)

    rendered = entities.dispatch_by_kind(
        lambda kind: kind.render(col("mention"), col("surrogate"))
    )
    is_name = ~col("kind").isin(list(entities.STRUCTURED_KINDS))
    replacements = (
        lookup_join(
            mentions, surrogates, ["kind", "value"], spread_by="row", how="inner"
        )
        .groupBy("row")
        .agg(
            sort_array(collect_set(struct("place", rendered.alias("text"))))[
                "text"
            ].alias("replacements"),
            collect_set(when(is_name, col("mention"))).alias("names"),
        )
    )
    rewritten = entities.interleave(
        split("text", _build_mention_pattern(col("names"))), col("replacements")
    )
    columns = (
        col("columns")
        .withField(
            "text", when(col("replacements").isNull(), col("text")).otherwise(rewritten)
        )
        .withField("n_replaced", zeroifnull(array_size("replacements")).cast("long"))
    )
    return (
        keyed_docs.join(replacements.hint("shuffle_hash"), "row", "left")
        .select(columns.alias("columns"))
        .select("columns.*")
    )


def assign_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """Assign a `surrogate` to each distinct (`kind`, `value`).

    Each entity uses its first candidate that is neither a real value nor already assigned. When entities collide on
    a candidate, it goes to the smallest `value` and the others are retried in the next pass.
    """
    originals = checkpoint(mentions.select("kind", "value").distinct())
    is_given_name = col("kind") == "given_name"
    assigned = [
        originals.filter(is_given_name).withColumn(
            "surrogate", literal_map(_build_given_name_mapping(key))[col("value")]
        )
    ]
    reserved = originals.withColumnRenamed("value", "surrogate")
    pending = originals.filter(~is_given_name)
    candidate = _generate_candidate(key)
    for start in count(0, _ATTEMPTS_PER_PASS):
        attempts = pending.withColumn(
            "attempt", explode(lit(list(range(start, start + _ATTEMPTS_PER_PASS))))
        )
        newly_assigned = checkpoint(
            checkpoint(attempts.withColumn("surrogate", candidate))
            .join(reserved, ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "value")
            .agg(min_by("surrogate", "attempt").alias("surrogate"))
            .groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"))
        )
        assigned.append(newly_assigned)
        reserved = reserved.unionByName(newly_assigned.drop("value"))
        pending = checkpoint(
            pending.join(newly_assigned, ["kind", "value"], "left_anti")
        )
        if pending.count() == 0:
            return reduce(DataFrame.unionByName, assigned)


def _extract_mentions(keyed_docs: DataFrame) -> DataFrame:
    """Return each `mention` with its `row` key, its index in that row (`place`), and its entity `kind` and `value`."""
    full_names = regexp_extract_all("text", lit(entities.FULL_NAME))
    names = array_distinct(
        flatten(transform(full_names, lambda name: split(name, " ")))
    )
    matches = regexp_extract_all("text", _build_mention_pattern(names), 0)
    return (
        # With a non-outer explode, Spark would run the regex a second time just to filter out rows without mentions.
        keyed_docs.select("row", posexplode_outer(matches).alias("place", "mention"))
        .filter(col("mention").isNotNull())
        .withColumn("kind", entities.classify_mention(col("mention")))
        .withColumn(
            "value", entities.dispatch_by_kind(lambda kind: kind.value(col("mention")))
        )
    )


def _build_mention_pattern(names: Column) -> Column:
    """Build a regex for structured entities and a document's names, trying longer names before their prefixes."""
    alternatives = concat_ws(
        "|", lit(entities.STRUCTURED_PATTERN), sort_array(names, asc=False)
    )
    return concat(
        lit(f"{entities.WORD_START}(?:"), alternatives, lit(f"){entities.WORD_END}")
    )


def _generate_candidate(key: str) -> Column:
    secret = lit(hmac.new(key.encode(), b"surrogates", "sha256").hexdigest())
    inner_hash = sha2(
        concat_ws(" ", secret, "kind", col("attempt").cast("string"), "value"), 256
    )
    pad_char = when(col("kind").isin("surname", "email"), "a").otherwise("0")
    padding = repeat(pad_char, col("attempt") - _FORMAT_PRESERVING_ATTEMPTS + 1)

    def generate_from_seed(seed: Column) -> Column:
        base = entities.dispatch_by_kind(lambda kind: kind.invent(col("value"), seed))
        return concat(base, entities.scramble(padding, reverse(seed)))

    return bind_once(sha2(concat(secret, inner_hash), 256), generate_from_seed)


def _build_given_name_mapping(key: str) -> dict[str, str]:
    """Map each given name one-to-one to a different name of the same script and gender, using a keyed rotation."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        mapping.update(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return mapping
