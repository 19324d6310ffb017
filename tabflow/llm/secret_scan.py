"""Detects credentials in text, including multi-part credentials that are only recognizable from nearby matches.

A short password, a user name or a host is too common to report alone. Each match therefore has a role (identifier,
secret or endpoint), and a weak match is reported only if an interval join finds a nearby match with a complementary
role in the same scope. Scopes end at blank lines and at section headers such as ``[production]``.

Tasks run only built-in expressions, and only match positions are shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tabflow.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    let,
    materialize,
    with_findings,
)

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE_CHARS = 300

_SPANS_TYPE = (
    "array<struct<kind: string, start: long, end: long, linked_to: array<string>>>"
)


class Detector(NamedTuple):
    """A Java regex rule: the leftmost non-overlapping ``pattern`` matches whose ``group`` has at least ``min_chars``."""

    kind: str
    role: str | None
    pattern: str
    weak: bool = False
    group: int = 0
    min_chars: int = 0


def _assignment_pattern(key_pattern: str, value_pattern: str) -> str:
    return rf"""(?i)({key_pattern})["']?\x20*+[:=]\x20*+["']?({value_pattern})"""


_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_UNQUOTED_CHAR = r"""[^\s"',;]"""

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        _assignment_pattern("password|passwd|secret|token|api_?key", f"{_VALUE_CHAR}+"),
        False,
        2,
        12,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}"),
    Detector("hex", SECRET, "[0-9a-f]{16,}"),
    Detector(
        "short_secret",
        SECRET,
        _assignment_pattern(
            "pass(?:word|wd|phrase)?|pwd|secret|token",
            f"(?!{_VALUE_CHAR}{{12}}){_UNQUOTED_CHAR}{{4,}}",
        ),
        weak=True,
    ),
    Detector(
        "random_token",
        SECRET,
        f"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{32}})(?={_TOKEN_CHAR}*[A-Z])(?={_TOKEN_CHAR}*[a-z])(?={_TOKEN_CHAR}*[0-9]){_TOKEN_CHAR}++",
        weak=True,
    ),
    Detector("url_password", SECRET, r"//[^\s/:@]++:[^\s/@]++@", weak=True),
    Detector(
        "account",
        IDENTIFIER,
        _assignment_pattern(
            "user(?:name)?|login|(?:client|account|app|key)_?id",
            f"(?!AKIA){_UNQUOTED_CHAR}{{3,}}",
        ),
        weak=True,
    ),
    Detector(
        "url", ENDPOINT, r"(?<![a-z])[a-z][a-z0-9+]{1,15}+://[^\s\"'<>]++", weak=True
    ),
    Detector(
        "host",
        ENDPOINT,
        _assignment_pattern("host(?:name)?|server|endpoint", f"{_UNQUOTED_CHAR}{{3,}}"),
        weak=True,
    ),
)

_SCOPE_END = Detector(
    "scope_end", None, r"\n[\x20\t\r]*+(?=\n|\[[^\[\]\n]++\][\x20\t\r]*+\n)"
)


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE_CHARS,
) -> DataFrame:
    """Add ``secret_spans``: all strong matches, plus weak ones within ``reach`` characters of a complementary match.

    A secret complements an identifier or an endpoint, and vice versa. Each span has its ``kind``, its ``start`` and
    exclusive ``end`` as zero-based character offsets, and the roles that it is ``linked_to``. Spans are sorted by
    start and then by detector order; spans of different kinds may overlap.

    Each row's result depends only on its full text, regardless of its id or any duplicates. All rows and other
    columns are preserved; an existing ``secret_spans`` column is overwritten. A null or empty text has no spans.
    Empty input gives an empty result.
    """
    matches_df = materialize(
        _find_matches(select_keyed_texts(docs), [*detectors, _SCOPE_END])
    )
    is_weak = _detector_property(
        [detector.weak for detector in detectors], col("detector")
    )
    reported_df = _with_links(matches_df, reach).filter(
        ~is_weak | (size("linked_to") > 0)
    )

    def to_output_span(span: Column) -> Column:
        kind = _detector_property(
            [detector.kind for detector in detectors], span.detector
        )
        return struct(
            kind.alias("kind"),
            *(span[name].alias(name) for name in ("start", "end", "linked_to")),
        )

    sorted_spans = sort_array(
        collect_list(struct("start", "detector", "end", "linked_to"))
    )
    spans_df = materialize(
        reported_df.groupBy(*DOCUMENT_KEY).agg(
            transform(sorted_spans, to_output_span).alias("spans")
        )
    )
    empty_spans = array().cast(_SPANS_TYPE)
    return with_findings(
        docs,
        spans_df,
        lambda findings: {"secret_spans": coalesce(findings.spans, empty_spans)},
    )


def _find_matches(texts_df: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per match: its document key, ``detector`` index, ``role``, ``start``, ``end`` and ``scope``.

    No built-in function returns all match positions, and searching again for each match would be quadratic. A running
    sum over the lengths of the matches and of the gaps between them gives the positions in one pass.
    """
    *match_arrays, scope_ends = (
        _match_lengths(col("text"), detector, index)
        for index, detector in enumerate(detectors)
    )
    all_matches = let(
        concat(*match_arrays),
        lambda matches: when(size(matches) > 0, concat(matches, scope_ends)),
    )
    matches_df = texts_df.select(*DOCUMENT_KEY, inline(all_matches)).distinct()

    detector_window = Window.partitionBy(*DOCUMENT_KEY, "detector").orderBy("number")
    end_offset = F.sum(col("gap") + col("length")).over(detector_window)
    offsets_df = (
        matches_df.repartition(*DOCUMENT_KEY)
        .withColumn("end", end_offset)
        .filter("passes")
    )
    role = _detector_property(
        [detector.role for detector in detectors], col("detector")
    )
    offsets_df = offsets_df.withColumns(
        {"start": col("end") - col("length"), "role": role}
    )

    scope = count_if(col("role").isNull()).over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    )
    scoped_df = offsets_df.select(
        *DOCUMENT_KEY, "detector", "role", "start", "end", scope.alias("scope")
    )
    return scoped_df.filter("role IS NOT NULL")


def _match_lengths(text: Column, detector: Detector, detector_index: int) -> Column:
    """Return one struct per match, in order: its length, the preceding gap's, and whether it meets ``min_chars``."""

    def build_match_structs(matches: Column, gaps: Column) -> Column:
        def to_struct(match: Column, index: Column) -> Column:
            value = (
                regexp_extract(match, detector.pattern, detector.group)
                if detector.group
                else match
            )
            return struct(
                lit(detector_index).alias("detector"),
                index.alias("number"),
                length(gaps[index]).alias("gap"),
                length(match).alias("length"),
                (length(value) >= detector.min_chars).alias("passes"),
            )

        return transform(matches, to_struct)

    def with_gaps(matches: Column) -> Column:
        return let(
            when(size(matches) > 0, split(text, detector.pattern)),
            lambda gaps: build_match_structs(matches, gaps),
        )

    return let(regexp_extract_all(text, lit(detector.pattern), 0), with_gaps)


def _with_links(matches_df: DataFrame, reach: int) -> DataFrame:
    """Add ``linked_to``, the complementary roles found within ``reach`` of each match in the same scope.

    This is a binned range join. Scopes are split into bins of width ``reach``, and each bin is aggregated to one
    extent (min start, max end) per role. A match joins only the few bins around it, so the join stays linear even
    in a text full of credentials. Its search range is wider than a bin and cannot fit between two matches in the
    same bin, so it overlaps an extent only if it overlaps a match.
    """
    bin_width = max(reach, 1)

    def explode_bins(margin: int) -> Column:
        first_bin = floor((col("start") - margin) / bin_width)
        last_bin = floor((col("end") + margin) / bin_width)
        return explode(sequence(first_bin, last_bin))

    # Wrap the join key in a struct so that rows with a null id still match.
    scoped_df = matches_df.withColumn("scope", struct(*DOCUMENT_KEY, "scope"))
    extents_df = scoped_df.withColumn("cell", explode_bins(0)).groupBy(
        "scope", "cell", col("role").alias("other_role")
    )
    extents_df = extents_df.agg(
        F.min("start").alias("other_start"), F.max("end").alias("other_end")
    )

    is_nearby = (col("other_start") <= col("end") + reach) & (
        col("start") <= col("other_end") + reach
    )
    is_complementary = (col("role") == SECRET) != (col("other_role") == SECRET)
    linked_to = sort_array(
        collect_set(when(is_nearby & is_complementary, col("other_role")))
    )
    joined_df = scoped_df.withColumn("cell", explode_bins(reach)).join(
        extents_df, ["scope", "cell"]
    )
    return joined_df.groupBy(*DOCUMENT_KEY, "detector", "start", "end").agg(
        linked_to.alias("linked_to")
    )


def _detector_property(values: list, detector_index: Column) -> Column:
    return array(*map(lit, values))[detector_index]
