"""Detect credentials in text with regex patterns and randomness tests, using only built-in DataFrame functions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    collect_list,
    concat,
    exists,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rowloom.cluster.scratch import materialize
from rowloom.llm.documents import select_id_and_text
from rowloom.llm.randomness import filter_random_tokens, with_randomness_p_value


class SecretPattern(NamedTuple):
    """A regex that detects one kind of secret.

    Capture group `group` holds the secret and must end where the match ends. Secrets shorter than `min_length`
    are dropped.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"
# The randomness tests use about 200 bytes per character, so longer tokens (e.g. embedded images) are chunked.
MAX_TOKEN_LENGTH = 4096

_TOKEN_CHARACTER = "[a-zA-Z0-9+/_-]"


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = PATTERNS,
    min_token_length: int = 20,
    false_discovery_rate: float = 0.05,
    whole_matches: bool = False,
) -> DataFrame:
    """Return `doc_id` and the detected secret `spans` for each row.

    Each span has a `kind`, a `start` and an exclusive `end`, with offsets in code points. It covers only the
    secret unless `whole_matches` is set, which also includes the name the secret is assigned to.

    Each pattern contributes its leftmost non-overlapping matches. Runs of at least `min_token_length` base64
    characters also go through the `randomness` tests, in chunks if very long. Those that pass become spans of
    kind `random`, unless a pattern matched the identical span. Spans are sorted by start, then by pattern order,
    with `random` last.

    Texts without secrets get an empty list. Null ids are preserved, and duplicate rows get identical spans. Token
    frequency does not affect which tokens pass. The texts are read once and never shuffled.
    """
    if not 2 <= min_token_length <= MAX_TOKEN_LENGTH:
        raise ValueError(f"min_token_length must be from 2 to {MAX_TOKEN_LENGTH}")
    all_patterns = [*patterns, _token_pattern(min_token_length)]
    scanned = materialize(
        _find_pattern_matches(select_id_and_text(docs), all_patterns, whole_matches),
        "secret-candidates",
    )

    candidates = scanned.select("row", inline("candidates")).withColumn(
        "length", length("token")
    )
    hashed = with_randomness_p_value(candidates).withColumn(
        "token_hash", xxhash64("token")
    )
    scored = materialize(hashed.drop("token"), "secret-tests")
    random_tokens = filter_random_tokens(
        scored, false_discovery_rate, identity=["token_hash"]
    )
    random_spans = random_tokens.groupBy("row").agg(
        collect_list("place").alias("random")
    )

    spans_by_kind = concat("places", array(coalesce("random", array())))
    merged = scanned.join(random_spans, "row", "left").withColumn(
        "ordered", _sort_spans(spans_by_kind)
    )
    return merged.select(
        "doc_id",
        _label_spans(F.col("ordered"), [p.kind for p in all_patterns]).alias("spans"),
    )


def _token_pattern(min_length: int) -> SecretPattern:
    """Build the candidate token pattern. A remainder shorter than `min_length` is merged into the last chunk."""
    chunk = f"{_TOKEN_CHARACTER}{{{min_length},{MAX_TOKEN_LENGTH}}}+"
    return SecretPattern(
        RANDOM_KIND,
        f"{chunk}(?:{_TOKEN_CHARACTER}{{1,{min_length - 1}}}+(?!{_TOKEN_CHARACTER}))?",
    )


def _find_pattern_matches(
    docs: DataFrame, patterns: Sequence[SecretPattern], whole_matches: bool
) -> DataFrame:
    """Match all patterns per text. `candidates` holds the last pattern's matches, `places` the spans of the others.

    Spark's regex functions do not return match offsets, so these are derived from the lengths of the matches and
    the gaps between them. Each step is a separate projection so lambdas reuse its result instead of recomputing it.
    """
    indexed = list(enumerate(patterns))
    matched = (
        docs.withColumns(
            {
                f"matches{n}": regexp_extract_all("text", lit(p.regex), 0)
                for n, p in indexed
            }
        )
        .withColumns(
            {f"ends{n}": _match_ends(F.col(f"matches{n}"), p) for n, p in indexed}
        )
        .withColumns(
            {
                f"finds{n}": _extract_spans(f"matches{n}", f"ends{n}", p, whole_matches)
                for n, p in indexed
            }
        )
    )
    *match_cols, candidates = (F.col(f"finds{n}") for n, _ in indexed)
    spans = array(*(col["place"] for col in match_cols)).cast(
        "array<array<struct<start:int,end:int>>>"
    )
    row_id = monotonically_increasing_id().alias("row")
    return matched.select(
        row_id, "doc_id", spans.alias("places"), candidates.alias("candidates")
    )


def _match_ends(matches: Column, pattern: SecretPattern) -> Column:
    """Return the end offset of each match, or null if there are none, so most texts skip further regex passes."""
    gaps = F.slice(split("text", pattern.regex), 1, size(matches))
    offset_deltas = zip_with(
        gaps, matches, lambda gap, match: length(gap) + length(match)
    )
    return when(size(matches) > 0, _prefix_sums(offset_deltas, size(matches)))


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. Appending to an array would copy it once per element."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    return aggregate(sequence(lit(0), log2(count).cast("int")), values, scan_step)


def _extract_spans(
    matches_col: str, ends_col: str, pattern: SecretPattern, whole_matches: bool
) -> Column:
    def build_match(token: Column, index: Column) -> Column:
        span_text = get(matches_col, index) if whole_matches else token
        end = get(ends_col, index)
        span = struct((end - length(span_text)).alias("start"), end.alias("end"))
        return struct(span.alias("place"), token.alias("token"))

    matches = transform(
        regexp_extract_all("text", lit(pattern.regex), pattern.group), build_match
    )
    valid_matches = F.filter(
        matches, lambda match: length(match["token"]) >= pattern.min_length
    )
    return when(isnotnull(ends_col), valid_matches).otherwise(array())


def _sort_spans(spans_by_kind: Column) -> Column:
    def add_rank(spans: Column, rank: Column) -> Column:
        return transform(
            spans, lambda span: struct(span["start"], rank.alias("rank"), span["end"])
        )

    return sort_array(flatten(transform(spans_by_kind, add_rank)))


def _label_spans(sorted_spans: Column, kinds: list[str]) -> Column:
    """Label each span with its kind, dropping spans of the last kind that duplicate another span.

    The spans are sorted, so only the few preceding ones need to be checked for a duplicate.
    """
    last_rank = len(kinds) - 1

    def should_keep(span: Column, index: Column) -> Column:
        preceding = F.slice(
            sorted_spans,
            greatest(index - last_rank, lit(0)) + 1,
            least(index, lit(last_rank)),
        )
        is_duplicate = exists(
            preceding, lambda other: other.dropFields("rank") == span.dropFields("rank")
        )
        return (span["rank"] < last_rank) | ~is_duplicate

    def label_span(span: Column) -> Column:
        return struct(
            lit(kinds)[span["rank"]].alias("kind"), span["start"], span["end"]
        )

    return transform(F.filter(sorted_spans, should_keep), label_span)
