"""Recognising licence notices by their sentences (German, Manabe and Inoue, 2010), in one pass of SQL functions.

A text becomes a sequence of identifiers, one or more for each sentence. Ordered rules are then matched against
that sequence, so wrapping, comment marks, case and punctuation play no part.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.llm.frames import let, columns_except
from cartsignal.llm.license_rules import (
    COPYLEFT,
    LICENSE_KEYWORDS,
    PERMISSIVE,
    PREAMBLE,
    RESTRICTED,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from cartsignal.sources.frames import array_literal

# From the loosest terms to the strictest.
CATEGORIES = (PERMISSIVE, COPYLEFT, RESTRICTED)
NO_LICENSE = "none"

# The identifiers that end every sentence with a cue, known or not, and every sentence without one.
_OTHER_LEGAL, _PROSE = "other", "-"
_SENTENCE_END = r"(?<!\bv)[.!?]\s|\n[^\p{L}\p{N}\n]*\n"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add what each whole ``text`` says about its licence, in place of any columns with the same names.

    ``licenses`` lists every licence found, sorted. ``license`` is the strictest of them, the earliest rule among
    equals, and ``license_category`` its category. ``license_sentences`` are the known sentences, in order.

    A null or empty text, like one without a notice, has empty lists, a null ``license`` and the category ``none``.
    Repeated rows stay repeated.
    """
    findings = let(
        let(F.lower(F.coalesce("text", F.lit(""))), _extract_sentence_ids),
        _match_license_rules,
    )
    new = ("license", "license_category", "licenses", "license_sentences")
    return docs.select(*columns_except(docs, *new), F.inline(F.array(findings)))


def _has_license_keyword(text: Column) -> Column:
    return reduce(or_, (text.contains(cue) for cue in LICENSE_KEYWORDS))


def _extract_sentence_ids(lowered: Column) -> Column:
    def of_sentence(sentence: Column) -> Column:
        words = F.regexp_replace(
            F.concat(F.lit(" "), sentence, F.lit(" ")), r"[^\p{L}\p{N}]+", " "
        )
        normalised = F.replace(words, F.lit("licenc"), F.lit("licens"))
        # The number of a clause is no sentence.
        plain = F.when(sentence.rlike(r"\p{L}{2}"), F.lit([_PROSE])).otherwise(
            F.lit([])
        )
        return F.when(
            _has_license_keyword(sentence), let(normalised, _match_known_sentences)
        ).otherwise(plain)

    identifiers = F.flatten(F.transform(F.split(lowered, _SENTENCE_END), of_sentence))
    return F.when(_has_license_keyword(lowered), identifiers).otherwise(F.lit([]))


def _match_known_sentences(sentence: Column) -> Column:
    """The known sentences within a sentence, in order. Lists and unpunctuated lines put several into one."""
    places = [
        F.struct(
            F.regexp_instr(sentence, F.lit(rf"(?<!\w)(?:{pattern}) ")).alias("at"),
            F.lit(name).alias("id"),
        )
        for name, pattern in SENTENCE_PATTERNS.items()
    ]
    return F.array_append(
        F.sort_array(F.filter(F.array(*places), lambda place: place.at > 0)).id,
        _OTHER_LEGAL,
    )


def _compile_rule(number: int, rule: LicenseRule) -> dict:
    """A rule as a pattern on identifiers with a space after each, and what is left where it has matched."""
    between = r"((?:\w+ ){0,8}?)"
    preamble = rf"(?:(?:{'|'.join(PREAMBLE)}) (?:{_OTHER_LEGAL} )?){{0,32}}"
    return {
        "strictness": CATEGORIES.index(rule.category),
        "precedence": -number,
        "license": rule.license,
        "category": rule.category,
        "pattern": rf"\b{preamble}"
        + between.join(f"{name} " for name in rule.sentences),
        "remains": "".join(f"${gap}" for gap in range(1, len(rule.sentences))),
    }


def _match_license_rules(identifiers: Column) -> Column:
    rule_type = "struct<strictness: int, precedence: int, license: string, category: string, pattern: string, "
    rule_type += "remains: string>"
    rules = array_literal(
        [_compile_rule(number, rule) for number, rule in enumerate(RULES)],
        f"array<{rule_type}>",
    )

    def apply(state: Column, rule: Column) -> Column:
        matched = F.struct(
            F.regexp_replace(state.sequence, rule.pattern, rule.remains).alias(
                "sequence"
            ),
            F.array_append(state.found, rule).alias("found"),
        )
        return F.when(F.regexp_like(state.sequence, rule.pattern), matched).otherwise(
            state
        )

    def report(state: Column) -> Column:
        strictest = F.array_max(state.found)
        return F.struct(
            strictest.license.alias("license"),
            F.coalesce(strictest.category, F.lit(NO_LICENSE)).alias("license_category"),
            F.sort_array(F.array_distinct(state.found.license)).alias("licenses"),
            known.alias("license_sentences"),
        )

    known = F.filter(identifiers, lambda name: ~name.isin(_OTHER_LEGAL, _PROSE))
    start = F.struct(
        F.concat(F.array_join(identifiers, " "), F.lit(" ")).alias("sequence"),
        F.slice(rules, 1, 0).alias("found"),
    )
    return F.aggregate(
        F.when(F.size(known) > 0, rules).otherwise(F.slice(rules, 1, 0)),
        start,
        apply,
        report,
    )
