"""Line-first cleaning: judge each line, remove those that fail, and reject a document that loses too much.

Everything here is a built-in expression over one row, so there is no shuffle and no Python in the tasks.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tabflow.llm.corpus import WORD, let, temp_column_name

SYMBOL = "[#*$%&|<>]"
REPEAT_NGRAM_WORDS = 3

# A full stop, question mark or exclamation mark of the common scripts, where it ends a sentence.
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?!\S)|[。！？]"""
_REPEATED_PUNCTUATION = "[!?]{2,}"
# What menus and breadcrumb trails put between their entries.
_MENU_SEPARATOR = r"\s[|>»›•·/](?!\S)"

# Wording of the notices that sites repeat on every page.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """The limits for lines and for whole documents.

    A line fails, by the first rule that applies, as:

    - ``boilerplate`` if it has one of the ``phrases`` and at most ``notice_chars`` characters. A longer line is a
      paragraph that happens to mention the phrase.
    - ``navigation`` if it has at least two menu separators and at most ``menu_entry_chars`` characters per entry.
    - ``punctuation`` if no sentence ends in it, or if symbols and stacked marks such as ``!!`` make up more than
      ``max_noise_share`` of it.

    A document is rejected if those lines held more than ``max_lost_share`` of its characters, if it has fewer than
    ``min_words`` words, or if more than ``max_repeat_percent`` of its words lie in repeated three-word windows.
    """

    phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    notice_chars: int = 300
    menu_entry_chars: int = 30
    max_noise_share: float = 0.1
    max_lost_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50

    def clean(self, docs: DataFrame) -> DataFrame:
        """Add ``clean_text``, the ``text_statistics`` of the text as given, and the verdict with its reasons.

        The reasons are ``n_boilerplate_lines``, ``n_navigation_lines``, ``n_punctuation_lines``, ``lost_share`` and
        ``base_failed``, which stands for too few or too repetitive words. The verdict is ``kept``.

        Every row is judged by its whole text alone, whatever its id and however often it is repeated, and is returned
        with its other columns; those with the names above are replaced. A null text counts as empty, has all counts
        at zero and is rejected. Lines without words stay. An empty table gives an empty result.
        """
        text = coalesce(col("text"), lit(""))
        lines = temp_column_name()
        statistics = temp_column_name()
        judged = transform(
            split(text, "\n"),
            lambda line: _struct(line=line, fault=self.line_fault(line)),
        )
        table = docs.withColumns({lines: judged, statistics: text_statistics(text)})

        def failing(fault: str) -> Column:
            return size(F.filter(lines, lambda entry: entry.fault == fault)).cast(
                "long"
            )

        figures = col(statistics)
        lost = F.length(
            array_join(F.filter(lines, lambda entry: entry.fault.isNotNull()).line, "")
        )
        lost_share = lost / greatest(F.length(text), lit(1))
        repetitive = (
            100 * figures.n_repeat_words > self.max_repeat_percent * figures.n_words
        )
        base_failed = (figures.n_words < self.min_words) | repetitive
        columns = {
            "clean_text": array_join(
                F.filter(lines, lambda entry: entry.fault.isNull()).line, "\n"
            ),
            **{name: figures[name] for name in table.schema[statistics].dataType.names},
            **{
                f"n_{fault}_lines": failing(fault)
                for fault in ("boilerplate", "navigation", "punctuation")
            },
            "lost_share": lost_share,
            "base_failed": base_failed,
            "kept": ~base_failed & (lost_share <= self.max_lost_share),
        }
        return table.withColumns(columns).drop(lines, statistics)

    def line_fault(self, line: Column) -> Column:
        """The name of the rule that a line fails, or null."""
        length = F.length(line)
        has_phrase = (
            line.rlike(f"(?iu){'|'.join(map(re.escape, self.phrases))}")
            if self.phrases
            else lit(False)
        )
        separators = regexp_count(line, lit(_MENU_SEPARATOR))
        noise = length - F.length(
            regexp_replace(line, f"{SYMBOL}+|{_REPEATED_PUNCTUATION}", "")
        )
        fault = (
            when((length <= self.notice_chars) & has_phrase, "boilerplate")
            .when(
                (separators >= 2)
                & (length / (separators + 1) <= self.menu_entry_chars),
                "navigation",
            )
            .when(
                ~line.rlike(_SENTENCE_END) | (noise > self.max_noise_share * length),
                "punctuation",
            )
        )
        return when(line.rlike(WORD), fault)


def text_statistics(text: Column) -> Column:
    """A struct of counts for a text that is not null.

    They are ``n_words``; ``word_chars``, the characters in words; ``n_symbols``; ``n_dup_lines``, the lines with a
    word that equal an earlier one; and ``n_repeat_words``, the words in three-word windows that occur more than once.
    """
    filled_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def counts(words: Column) -> Column:
        figures = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": let(
                filled_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _count_repeated_ngram_words(words),
        }
        return _struct(
            **{name: figure.cast("long") for name, figure in figures.items()}
        )

    return let(regexp_extract_all(text, lit(WORD), 0), counts)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Sorting the windows puts equal ones side by side, so a long text needs no search per window."""

    def window(start: Column) -> Column:
        return _struct(
            words=concat_ws(
                " ", *(words[start + step] for step in range(REPEAT_NGRAM_WORDS))
            ),
            start=start,
        )

    def covered(ordered: Column) -> Column:
        def repeats(entry: Column, place: Column) -> Column:
            return (entry.words == get(ordered, place - 1).words) | (
                entry.words == get(ordered, place + 1).words
            )

        spans = transform(
            F.filter(ordered, repeats).start,
            lambda start: sequence(start, start + REPEAT_NGRAM_WORDS - 1),
        )
        return size(array_distinct(flatten(spans)))

    windows = transform(sequence(lit(0), size(words) - REPEAT_NGRAM_WORDS), window)
    return when(
        size(words) > REPEAT_NGRAM_WORDS, let(sort_array(windows), covered)
    ).otherwise(0)


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
