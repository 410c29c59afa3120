"""Language identification for web pages, based on their text, markup and URL.

    posterior = text likelihood x markup likelihood x host prior

The text likelihood comes from a naive Bayes model over byte trigrams. The other two factors are estimated from the
crawl itself by aggregating the text predictions. A declared language is weighted by how well it agrees with the text
of the pages that declare it. Priors are smoothed hierarchically: host towards domain, domain towards top-level
domain (TLD), and TLD towards its country's language and the crawl-wide distribution. As a result, the text
likelihood dominates for long texts, while markup and priors dominate for short or empty ones. A page's own text is
excluded from its priors (leave-one-out).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    greatest,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from chainsift.errors import JobError
from chainsift.functions.literals import literal_map
from chainsift.functions.reuse import bind_once
from chainsift.llm.arrays import flatten_binary, slice_batches
from chainsift.operators.skew import lookup_join
from chainsift.session import checkpoint, ship_library

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# TLDs grouped by the primary language of their country.
SUFFIX_LANGUAGES = {
    "de": "de at li",
    "en": "uk us au nz ie gov edu",
    "es": "es mx ar cl pe uy ve ec",
    "fr": "fr mc",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "pt br",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

# Prior weight given to a declared language or country TLD before any pages are observed.
_INITIAL_TRUST = 0.8
_FEATURE_BITS = 15
_FEATURES = 1 << _FEATURE_BITS
# Map non-letter ASCII bytes to spaces, since they carry no language signal.
_LETTERS_ONLY = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)],
    np.uint8,
)

_BOILERPLATE_PATTERN = r"(?is)<(?:(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[a-z/!?][^<>]*+>)|&#?\w{1,12};"
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})\b""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})\b""",
)
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*?)\.?(?:[/?#:\s]|$)"
)
_DOMAIN_PATTERN = r"([^.]+\.(?:(?:co|com|org|net|ac|gov|edu)\.[a-z]{2}|[^.]+))$"


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of the hashed trigrams, with one row per entry in `languages`."""

    languages: list[str]
    weights: np.ndarray


def train_text_model(documents: DataFrame) -> TextModel:
    """Train a trigram model on `text`, labelled by `lang`. Rows missing either are ignored.

    If no rows remain, the model's only language is `UNDETERMINED`.
    """
    ship_library(documents.sparkSession)
    labelled = documents.filter(col("lang") != "").select("lang", "text").dropna()
    languages = sorted(
        row["lang"]
        for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise JobError(
            f"the documents are labelled with more than {MAX_LANGUAGES} languages"
        )
    totals = (
        labelled.withColumn("text", make_valid_utf8("text"))
        .mapInArrow(partial(_count_trigrams, languages), "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = languages or [UNDETERMINED]
    counts = np.zeros((len(languages), _FEATURES))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    # Smoothing with the cross-language mean bounds each trigram's influence and makes unseen trigrams neutral.
    return TextModel(
        languages,
        np.log(0.99 * probs + 0.01 * probs.mean(axis=0) + 1e-9).astype(np.float32),
    )


def identify_languages(
    pages: DataFrame, model: TextModel, smoothing: float = 10.0
) -> DataFrame:
    """Predict the most likely `language` and its `probability` for each (`page_id`, `url`, `html`) row.

    The output also includes the underlying signals: `text_language` (null if the text has no letters),
    `declared_language` (null unless the model supports it) and `host`. `smoothing` is the pseudo-count, in pages,
    given to the parent level's prior. A null or unparseable URL or markup contributes no evidence. Ties are broken
    alphabetically by language, and duplicate rows are counted separately.
    """
    ship_library(pages.sparkSession)
    languages = model.languages
    signals = checkpoint(_extract_page_signals(pages, model))
    vote_sums = F.array(*(F.sum(col("votes")[i]) for i in range(len(languages))))

    def sum_votes(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(vote_sums.alias("votes"))

    host_votes = checkpoint(sum_votes(signals, "suffix", "domain", "host"))
    global_votes = np.array(
        [(votes or 0) + 1 for votes in sum_votes(host_votes).first()["votes"]],
        np.float64,
    )
    global_prior = lit((global_votes / global_votes.sum()).tolist())
    level_votes = host_votes.filter(col("host") != "").withColumnRenamed(
        "votes", "host_votes"
    )
    for level in ("domain", "suffix"):
        level_votes = lookup_join(
            level_votes,
            sum_votes(host_votes, level).withColumnRenamed("votes", f"{level}_votes"),
            [level],
            "host",
        )
    declared_votes = sum_votes(signals, "declared").withColumnRenamed(
        "votes", "declared_votes"
    )
    enriched = lookup_join(
        signals, level_votes.drop("suffix", "domain"), ["host"], spread_by="page_id"
    )
    enriched = lookup_join(
        enriched,
        declared_votes,
        ["declared"],
        spread_by="page_id",
        lookup_rows=len(languages) + 1,
    )

    def bias_prior(language: Column) -> Column:
        """Return the global prior, biased towards `language` if the model supports it."""
        biased = zip_with(
            lit(languages),
            global_prior,
            lambda candidate, prob: (1 - _INITIAL_TRUST) * prob
            + when(candidate == language, _INITIAL_TRUST).otherwise(0),
        )
        return when(language.isin(languages), biased).otherwise(global_prior)

    def smooth_votes(level: str, parent_prior: Column) -> Column:
        """Return the leave-one-out language distribution of the page's group, smoothed towards `parent_prior`."""
        other_votes = zip_with(
            f"{level}_votes",
            "votes",
            lambda total, own: greatest(total - own, lit(0.0)),
        )
        smoothed = _normalise(
            zip_with(
                other_votes, parent_prior, lambda votes, prob: votes + smoothing * prob
            )
        )
        return when(col(f"{level}_votes").isNull(), parent_prior).otherwise(smoothed)

    language_by_suffix = {
        suffix: language
        for language, suffixes in SUFFIX_LANGUAGES.items()
        for suffix in suffixes.split()
    }
    enriched = enriched.withColumn(
        "prior", bias_prior(try_element_at(literal_map(language_by_suffix), "suffix"))
    )
    for level in ("suffix", "domain", "host"):
        enriched = enriched.withColumn("prior", smooth_votes(level, col("prior")))
    markup_likelihood = zip_with(
        smooth_votes("declared", bias_prior(col("declared"))),
        global_prior,
        lambda conditional, prior: conditional / prior,
    )
    scored = enriched.withColumn(
        "posterior",
        _normalise(
            _multiply_elementwise(
                _multiply_elementwise(col("likelihood"), markup_likelihood),
                col("prior"),
            )
        ),
    )
    return scored.select(
        "page_id",
        _argmax_language(languages, "posterior").alias("language"),
        array_max("posterior").alias("probability"),
        when(array_max("votes") > 0, _argmax_language(languages, "votes")).alias(
            "text_language"
        ),
        col("declared").alias("declared_language"),
        nullif("host", lit("")).alias("host"),
    )


def _extract_page_signals(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract per-page signals. `votes` is the normalised `likelihood`, or all zeros if the text has no letters."""
    html = make_valid_utf8(coalesce("html", lit("")))
    declared = coalesce(
        *(
            nullif(regexp_extract(html, pattern, 1), lit(""))
            for pattern in _LANGUAGE_DECLARATION_PATTERNS
        )
    )
    parsed = pages.select(
        col("page_id").cast("long").alias("page_id"),
        regexp_extract(lower(coalesce("url", lit(""))), _HOST_PATTERN, 1).alias("host"),
        lower(declared).alias("declared"),
        regexp_replace(html, _BOILERPLATE_PATTERN, " ").alias("text"),
    )
    score = partial(
        _score_texts, pages.sparkSession.sparkContext.broadcast(model.weights)
    )
    schema = "page_id long, host string, declared string, likelihood array<double>, votes array<double>"
    return parsed.mapInArrow(score, schema).withColumns(
        {
            "declared": when(col("declared").isin(model.languages), col("declared")),
            "domain": regexp_extract(
                substring_index("host", ".", -3), _DOMAIN_PATTERN, 1
            ),
            "suffix": when(
                col("host").contains("."), substring_index("host", ".", -1)
            ).otherwise(""),
        }
    )


def _normalise(values: Column) -> Column:
    def divide_by_sum(array: Column) -> Column:
        return aggregate(
            array,
            lit(0.0),
            lambda acc, x: acc + x,
            lambda total: transform(array, lambda x: x / total),
        )

    return bind_once(values, divide_by_sum)


def _multiply_elementwise(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a * b)


def _argmax_language(languages: Sequence[str], column: str) -> Column:
    return element_at(
        lit(languages), array_position(column, array_max(column)).cast("int")
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centred on each letter byte and return (bounds, features)."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    bounds, data = flatten_binary(padded)
    data = _LETTERS_ONLY[data]
    data_u32 = data.astype(np.uint32)
    letter_positions = np.flatnonzero(data[1:-1] != 0x20)
    trigrams = (data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:])[
        letter_positions
    ]
    return (
        np.searchsorted(letter_positions, bounds),
        trigrams * 0x9E3779B1 >> 32 - _FEATURE_BITS,
    )


def _count_trigrams(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), _FEATURES), np.int64)
    for batch in slice_batches(batches):
        for language in batch["lang"].unique():
            _, features = _hash_trigrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            counts[languages.index(language.as_py())] += np.bincount(
                features, minlength=_FEATURES
            )
    yield pa.record_batch({"cell": np.flatnonzero(counts), "count": counts[counts > 0]})


def _score_texts(
    weights: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        bounds, features = _hash_trigrams(batch["text"])
        features_per_text = (features[start:stop] for start, stop in pairwise(bounds))
        log_likelihood = np.array(
            [
                weights.value.take(text_features, axis=1).sum(axis=1, dtype=float)
                for text_features in features_per_text
            ]
        )
        # Each letter appears in three trigrams, so divide by 3 to count it once.
        likelihood = np.exp(
            (log_likelihood - log_likelihood.max(axis=1, keepdims=True)) / 3
        )
        likelihood /= likelihood.sum(axis=1, keepdims=True)
        votes = likelihood * (np.diff(bounds) > 0)[:, None]
        yield (
            batch.drop_columns("text")
            .append_column("likelihood", pa.array(list(likelihood)))
            .append_column("votes", pa.array(list(votes)))
        )
