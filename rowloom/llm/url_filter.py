"""Allow or block URLs using wildcard rules, all matched simultaneously by a bit-parallel automaton.

Each rule uses one bit per character in a multiword bit vector. A bit is set while the URL prefix read so far
matches its rule up to that character, and one shift and two masks per byte advance all rules together
(Baeza-Yates and Gonnet's Shift-And). There is no backtracking, so matching is linear in URL length for any rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, regexp_extract

from rowloom.cluster.tasks import map_batches
from rowloom.limits import require_fits_in_task_memory
from rowloom.llm.batches import byte_lookup_table, byte_view
from rowloom.llm.documents import lower_ascii, sanitize_text

Verdict = Literal["allow", "block"]

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_WORD_BITS = 64
_STATE_WORDS_PER_STEP = 1 << 16
_ANY_BYTE = np.ones(256, bool)
_HOST_BYTES = ~byte_lookup_table(b"/")
_CONTINUATION_BYTES = byte_lookup_table(bytes(range(0x80, 0xC0)))


class UrlRule(NamedTuple):
    """A rule that applies to a URL if any of `globs` fully matches its lowercased host followed by its path.

    `*` matches any sequence of characters, `?` matches one, and a backslash escapes the next character. Wildcards
    before the first `/` of a glob match only within the host.
    """

    name: str
    verdict: Verdict
    globs: Sequence[str]


def build_site_rules(sites: Iterable[tuple[Verdict, str]]) -> list[UrlRule]:
    """Rules from names like `example.net/en/`: that host and its subdomains, where the path starts like that.

    The longest name comes first, and of equally long ones the earlier.
    """
    rules = []
    for verdict, name in sorted(sites, key=lambda site: -len(site[1])):
        host, slash, path = "".join(
            f"\\{c}" if c in "*?\\" else c for c in name
        ).partition("/")
        hosts = [host.lower(), f"*.{host.lower()}"]
        rules.append(
            UrlRule(name, verdict, _build_globs(hosts, f"/{path}*" if slash else None))
        )
    return rules


def _build_globs(hosts: Sequence[str], path: str | None = None) -> list[str]:
    """Build globs for `path` on each host. If `path` is omitted, they match any path, including an empty one."""
    return [
        host + suffix for host in hosts for suffix in ([path] if path else ["", "/*"])
    ]


# A small starter blocklist of pages that rarely contain useful prose.
DEFAULT_BLOCK_RULES = (
    UrlRule(
        "gambling",
        "block",
        _build_globs(["*casino*", "*poker*", "*betting*", "*-bets.*"]),
    ),
    UrlRule(
        "adult", "block", _build_globs(["*porn*", "*.xxx", "adult-*", "*.adult-*"])
    ),
    UrlRule(
        "spam", "block", _build_globs(["*viagra*", "*-pills.*", "spam-*", "*.spam-*"])
    ),
    UrlRule(
        "advertising", "block", _build_globs(["ads.*", "*.ads.*", "ads-*", "*.ads-*"])
    ),
    UrlRule("downloads", "block", ["*/*.exe", "*/*.apk", "*/*.zip", "*/*.torrent"]),
    UrlRule(
        "accounts",
        "block",
        ["*/wp-admin/*", "*/wp-login.php", "*/login", "*/checkout/*"],
    ),
)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: Verdict = "allow"
) -> DataFrame:
    """Classify each row's `url`, returning `page_id`, `host`, `path`, the first matching `rule` and its `verdict`.

    The host follows the first `://` and is ASCII-lowercased. Query and fragment are ignored. A null URL, or one
    without `://`, has an empty host and path. If no rule matches, `rule` is null and the verdict is `default`.
    Null ids and duplicate rows are preserved, and other columns are ignored. Does not trigger a shuffle.
    """
    spark = pages.sparkSession
    rule_per_glob = [rule for rule in rules for _ in rule.globs]
    globs = [glob for rule in rules for glob in rule.globs]
    require_fits_in_task_memory(
        spark, WildcardAutomaton.table_words(globs), "the automaton of the URL rules"
    )
    names = pa.array([*(rule.name for rule in rule_per_glob), None], pa.string())
    verdicts = pa.array(
        [*(rule.verdict for rule in rule_per_glob), default], pa.string()
    )
    broadcast_rules = spark.sparkContext.broadcast(
        (WildcardAutomaton(globs), names, verdicts)
    )

    def classify_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        automaton, rule_names, rule_verdicts = broadcast_rules.value
        match_indices = automaton.first_matches(batch["canonical"])
        classified = batch.drop_columns("canonical").append_column(
            "rule", rule_names.take(match_indices)
        )
        yield classified.append_column("verdict", rule_verdicts.take(match_indices))

    url = sanitize_text(col("url"))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed_urls = pages.select(
        col("page_id").cast("bigint"),
        lower_ascii(host).alias("host"),
        path.alias("path"),
    )
    schema = "page_id bigint, host string, path string, rule string, verdict string"
    return map_batches(
        parsed_urls.withColumn("canonical", concat("host", "path")),
        classify_batch,
        schema,
    )


class WildcardAutomaton:
    """A Shift-And automaton that matches multiple globs.

    Each glob has a start bit, then one state bit per literal byte or `?`. A `*` adds a self-loop to the previous state.
    """

    def __init__(self, globs: Sequence[str]):
        num_words = self._state_words(globs)
        self._enters, self._stays = np.zeros((2, 256, num_words), np.uint64)
        self._starts, self._ends = np.zeros((2, num_words), np.uint64)
        last_bits, bit = [], -1
        for glob in globs:
            for state_index, (entry_bytes, loop_bytes) in enumerate(
                _compile_glob_states(glob)
            ):
                bit += 1
                word = bit // _WORD_BITS
                mask = np.uint64(1 << bit % _WORD_BITS)
                self._enters[entry_bytes, word] |= mask
                self._stays[loop_bytes, word] |= mask
                if state_index == 0:
                    self._starts[word] |= mask
            self._ends[word] |= mask
            last_bits.append(bit)
        self._last_bits = np.array(last_bits, np.int64)

    @classmethod
    def table_words(cls, globs: Sequence[str]) -> int:
        return 2 * 256 * cls._state_words(globs)

    @staticmethod
    def _state_words(globs: Sequence[str]) -> int:
        return sum(len(glob.encode()) + 1 for glob in globs) // _WORD_BITS + 1

    def first_matches(self, urls: pa.Array) -> np.ndarray:
        """Return the index of the first matching glob for each URL, or the number of globs if none matches."""
        data, offsets = byte_view(urls)
        lengths = np.diff(offsets)
        length_order = np.argsort(lengths)
        match_indices = np.empty(len(urls), np.int64)
        batch_size = max(1, _STATE_WORDS_PER_STEP // len(self._starts))
        for rows in (
            length_order[start : start + batch_size]
            for start in range(0, len(urls), batch_size)
        ):
            match_indices[rows] = self._first_accepted(
                self._run(data, offsets[rows], lengths[rows])
            )
        return match_indices

    def _run(
        self, data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run the automaton on all URLs in lockstep and return their final states. `lengths` must be ascending."""
        states = np.tile(self._starts, (len(offsets), 1))
        for position in range(lengths[-1]):
            num_finished = np.searchsorted(lengths, position, "right")
            active = states[num_finished:]
            symbols = data[offsets[num_finished:] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> (_WORD_BITS - 1)
            states[num_finished:] = (
                shifted & self._enters[symbols] | active & self._stays[symbols]
            )
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._ends
        word = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(states)), word]
        lowest_bit = word * _WORD_BITS + np.bitwise_count(~bits & (bits - 1))
        return np.where(
            bits != 0,
            np.searchsorted(self._last_bits, lowest_bit),
            len(self._last_bits),
        )


def _compile_glob_states(glob: str) -> list[list[np.ndarray | int]]:
    """Return the entry bytes and self-loop bytes for each state of a glob, as indices into a byte lookup table."""
    states = [[~_ANY_BYTE, ~_ANY_BYTE]]
    wildcard_bytes = _HOST_BYTES
    remaining = iter(glob.encode())
    for byte in remaining:
        if byte == ord("*"):
            states[-1][1] = wildcard_bytes
        elif byte == ord("?"):
            states.append([wildcard_bytes & ~_CONTINUATION_BYTES, _CONTINUATION_BYTES])
        else:
            literal = next(remaining, byte) if byte == ord("\\") else byte
            states.append([literal, ~_ANY_BYTE])
            wildcard_bytes = _ANY_BYTE if literal == ord("/") else wildcard_bytes
    return states
