"""Quality filtering: drop lines that fail a rule, then apply document-level checks.

All logic is row-level and uses built-in Spark functions, so the job is one scan with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    lower,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from kinrisk.llm.common.columns import (
    WORD,
    accumulate,
    bind,
    count_matches,
    find_all,
    null_to_empty,
    total,
)
from kinrisk.llm.common.tables import with_struct_fields

SYMBOL_PATTERN = r"[#*$%&|<>]"
MENU_SEPARATOR = r"\s[|>»›•·]\s"
REPEATED_PUNCTUATION = r"[!?]{2,}"

# Terminal punctuation in Latin, East Asian, Indic, Arabic, Ethiopic, Armenian, Greek, Burmese,
# Khmer and Tibetan scripts, or any Thai or Lao letter, since those scripts have no terminator.
# Closing quotes or brackets may follow.
SENTENCE_END = (
    r"[.!?…。！？．।॥؟۔።፧։\u037E။។།\u0E01-\u0EDF]"
    r"""(?:[\x20\xA0\u202F]?[\"'”“’»«)\]」』）])*+"""
)

# Lowercase phrases from consent banners, legal footers and widgets, keyed by language.
BOILERPLATE_PHRASES = {
    "en": (
        "accept cookies",
        "all rights reserved",
        "click here",
        "cookie policy",
        "enable javascript",
        "follow us on",
        "lorem ipsum",
        "privacy policy",
        "share this article",
        "skip to content",
        "subscribe to our newsletter",
        "terms of service",
        "terms of use",
        "use cookies",
        "uses cookies",
    ),
    "de": (
        "alle rechte vorbehalten",
        "artikel teilen",
        "cookie-richtlinie",
        "cookies akzeptieren",
        "datenschutzerklärung",
        "folgen sie uns",
        "hier klicken",
        "javascript aktivieren",
        "klicken sie hier",
        "newsletter abonnieren",
        "nutzt cookies",
        "nutzungsbedingungen",
        "verwenden cookies",
        "verwendet cookies",
        "zum inhalt springen",
    ),
    "es": (
        "aceptar cookies",
        "activa javascript",
        "aviso legal",
        "clic aquí",
        "comparte este artículo",
        "derechos reservados",
        "política de cookies",
        "política de privacidad",
        "saltar al contenido",
        "síguenos en",
        "suscríbete a nuestro",
        "términos de uso",
        "usa cookies",
        "utiliza cookies",
        "utilizamos cookies",
    ),
    "fr": (
        "abonnez-vous à notre",
        "accepter les cookies",
        "activer javascript",
        "aller au contenu",
        "cliquez ici",
        "conditions d'utilisation",
        "mentions légales",
        "partager cet article",
        "politique de confidentialité",
        "politique de cookies",
        "suivez-nous sur",
        "tous droits réservés",
        "utilise des cookies",
        "utilisons des cookies",
    ),
}

# Each trigram is packed into a long: its start index in the low bits and its hash above them.
_START_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules.

    Attributes:
        short_line_chars: Lines up to this length need terminal punctuation and are checked for
            boilerplate.
        min_wrap_chars: Minimum length for a line to be treated as hard-wrapped.
        chars_per_separator: One menu separator per this many characters marks a line as navigation.
        chars_per_symbol: One symbol per this many characters marks a line as noise.
        chars_per_repeated_mark: The equivalent threshold for repeated punctuation such as ``!!``.
        boilerplate: Phrases that mark a short line as boilerplate. Defaults to all languages.
        max_lost_percent: Maximum percentage of characters removed before a document is rejected.
        min_words: Minimum number of words in a document.
        max_repeat_percent: Maximum percentage of a document's words in repeated trigrams.
    """

    short_line_chars: int = 200
    min_wrap_chars: int = 30
    chars_per_separator: int = 40
    chars_per_symbol: int = 10
    chars_per_repeated_mark: int = 25
    boilerplate: tuple[str, ...] = tuple(chain(*BOILERPLATE_PHRASES.values()))
    max_lost_percent: int = 40
    min_words: int = 50
    max_repeat_percent: int = 50


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove failing lines from each ``text`` and flag whether to keep the document.

    Lines are checked for navigation, symbols, boilerplate and punctuation. Hard-wrapped prose
    needs terminal punctuation only on the last line of each paragraph.

    Adds these columns:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``: metrics for
      the original text. Repeated words are those in a trigram that occurs more than once.
    - ``base_failed``: the original is too short or too repetitive.
    - ``clean_text``: the passing lines. Blank lines pass, so clean text is returned unchanged.
    - ``n_removed_lines``, ``broken_rules``, ``lost_share``: what was removed, and why.
    - ``kept``: the original passes the base checks and the removed fraction is within the limit.

    Null text is treated as empty: all counts are 0 and it is not kept. Texts are never truncated.
    Rows are evaluated independently, so null ids and duplicate rows are allowed. A value exactly
    at a document-level threshold passes. Empty input produces empty output.
    """
    text = null_to_empty("text")
    lines = bind(split(text, "\n"), lambda raw_lines: _evaluate_lines(raw_lines, rules))
    with_metrics = with_struct_fields(docs, bind(find_all(text, WORD), _word_metrics))
    cleaned = with_struct_fields(with_metrics, bind(lines, _line_metrics))
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    return cleaned.withColumns(
        {
            "n_symbols": count_matches(text, SYMBOL_PATTERN),
            "base_failed": base_failed,
            "kept": ~base_failed & (col("lost_share") <= rules.max_lost_percent / 100),
        }
    )


def first_failed_rule(
    line: Column, rules: QualityRules = QualityRules(), ends_well: Column | None = None
) -> Column:
    """Return the first rule a line fails, or null. ``ends_well`` overrides the sentence-end check."""
    ends_well = (
        _passes_punctuation_check(line, rules) if ends_well is None else ends_well
    )

    def evaluate_rules(length: Column) -> Column:
        def is_dense(pattern: str, chars_per_match: int) -> Column:
            return count_matches(line, pattern) * chars_per_match >= length

        has_boilerplate = lower(line).rlike(_build_phrase_pattern(rules.boilerplate))
        return (
            when(~line.rlike(WORD), None)
            .when(is_dense(MENU_SEPARATOR, rules.chars_per_separator), "navigation")
            .when(is_dense(SYMBOL_PATTERN, rules.chars_per_symbol), "symbols")
            .when((length <= rules.short_line_chars) & has_boilerplate, "boilerplate")
            .when(
                ~ends_well
                | is_dense(REPEATED_PUNCTUATION, rules.chars_per_repeated_mark),
                "punctuation",
            )
        )

    return bind(F.length(line), evaluate_rules)


def _build_phrase_pattern(phrases: Iterable[str]) -> str:
    """Build a regex matching any phrase, anchored to word starts to skip other positions."""
    escaped = (re.escape(phrase).replace("'", "['’]") for phrase in phrases)
    return f"(?<![a-z])(?:{'|'.join(escaped) or '(?!)'})"


def _passes_punctuation_check(line: Column, rules: QualityRules) -> Column:
    """Check for terminal punctuation. Long lines may be truncated, so any sentence end counts."""
    at_end, anywhere = (
        line.rlike(SENTENCE_END + suffix) for suffix in (r"\s*$", r"(\s|$)")
    )
    return when(F.length(line) <= rules.short_line_chars, at_end).otherwise(anywhere)


def _evaluate_lines(lines: Column, rules: QualityRules) -> Column:
    """Return each line's ``text`` and first failed ``rule``.

    A hard-wrapped line inherits the result of the next line's sentence-end check.
    """

    def encode_ending(line: Column, i: Column) -> Column:
        next_line = get(lines, i + 1)
        length = F.length(line)
        # Hard wrapping breaks a line only if the next word would make it longer than all others.
        is_full = length + 1 + F.length(substring_index(next_line, " ", 1)) > F.length(
            next_line
        )
        may_wrap = length.between(rules.min_wrap_chars, rules.short_line_chars)
        # The nearest unwrapped line has the highest priority; its low bit holds the check result.
        priority = 2 * (size(lines) - i)
        return (
            when(_passes_punctuation_check(line, rules), priority + 1)
            .when(may_wrap & next_line.rlike(WORD) & is_full, 0)
            .otherwise(priority)
        )

    def evaluate_line(line: Column, ending_code: Column) -> Column:
        rule = first_failed_rule(line, rules, ends_well=ending_code % 2 == 1)
        return struct(line.alias("text"), rule.alias("rule"))

    ending_codes = reverse(
        accumulate(reverse(transform(lines, encode_ending)), greatest)
    )
    return zip_with(lines, ending_codes, evaluate_line)


def _word_metrics(words: Column) -> Column:
    return struct(
        size(words).cast("long").alias("n_words"),
        F.length(array_join(words, "")).cast("long").alias("word_chars"),
        when(size(words) > 3, _count_repeated_trigram_words(words))
        .otherwise(0)
        .alias("n_repeat_words"),
    )


def _line_metrics(lines: Column) -> Column:
    non_blank = F.filter(lines["text"], lambda line: line.rlike(WORD))
    n_duplicates = bind(
        non_blank, lambda texts: size(texts) - size(array_distinct(texts))
    )
    passed = F.filter(lines, lambda line: line["rule"].isNull())
    failed = F.filter(lines, lambda line: line["rule"].isNotNull())
    removed_chars, total_chars = (
        F.length(array_join(subset["text"], "")) for subset in (failed, lines)
    )
    return struct(
        n_duplicates.cast("long").alias("n_dup_lines"),
        array_join(passed["text"], "\n").alias("clean_text"),
        size(failed).cast("long").alias("n_removed_lines"),
        sort_array(array_distinct(failed["rule"])).alias("broken_rules"),
        (removed_chars / greatest(total_chars, lit(1))).alias("lost_share"),
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent.

    Trigrams are first sorted by hash. Only those that share a hash are then compared as strings.
    """

    def pack_trigram(start: Column) -> Column:
        trigram_hash = F.hash(words[start], words[start + 1], words[start + 2]).cast(
            "long"
        )
        return shiftleft(trigram_hash, _START_BITS).bitwiseOR(start)

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        text = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        # Each trigram adds three words, minus its overlap with the previous trigram.
        return total(
            transform(starts, lambda x, i: least(lit(3), x - get(starts, i - 1)))
        )

    packed_trigrams = transform(sequence(lit(0), size(words) - 3), pack_trigram)
    candidates = _filter_to_duplicate_keys(
        packed_trigrams, lambda packed: shiftright(packed, _START_BITS)
    )
    repeated = _filter_to_duplicate_keys(
        transform(candidates, unpack_trigram), lambda trigram: trigram["text"]
    )
    return bind(sort_array(repeated["start"]), count_covered_words)


def _filter_to_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose ``key`` occurs more than once. Values must sort by ``key`` first."""

    def keep_duplicates(ordered: Column) -> Column:
        def has_adjacent_duplicate(value: Column, i: Column) -> Column:
            return key(value).isin(key(get(ordered, i - 1)), key(get(ordered, i + 1)))

        return F.filter(ordered, has_adjacent_duplicate)

    return bind(sort_array(values), keep_duplicates)
