"""PII candidate extraction and the labelers that vote on candidates, all as Spark expressions.

Patterns favour recall, since the votes filter out false positives. Quantifiers are possessive or
bounded, and matches start only at the beginning of a character run, so matching takes linear time
on any text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketpanel.llm import gazetteers as lists
from marketpanel.llm.frames import let, running

CONTEXT_CHARS = 48

Test = Callable[[Column], Column]


@dataclass(frozen=True)
class PiiFormat:
    """One format of a `kind` of PII, with the rules used to evaluate a match.

    `pattern` finds candidates in texts that match the `needs` prefilter. `check` validates a
    checksum or range. A match of a `base` format that passes it is always reported. The regular
    expressions `layout`, `listed` and `public` match the conventional layout, a gazetteer entry
    and a non-PII value, respectively. `trusts` overrides the prior accuracy of labelers that are
    unusually reliable for this format.
    """

    kind: str
    pattern: str
    needs: str | None = None
    base: bool = False
    check: Test | None = None
    layout: str | None = None
    listed: str | None = None
    public: str | None = None
    trusts: Mapping[str, float] = field(default_factory=dict)


@dataclass(frozen=True)
class Labeler:
    """A labelling function that votes 1 (PII), -1 (not PII) or 0 (abstain) on a format's candidate.

    `trust` is its prior accuracy, assumed before any votes have been compared.
    """

    vote: Callable[[PiiFormat, Column], Column]
    trust: float


def _build_alternation(words: Iterable[str]) -> str:
    return f"(?iu:{'|'.join(map(re.escape, words))})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _has_valid_octets(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True)
    )


def _is_ipv6(value: Column) -> Column:
    """Check for a global unicast address with eight groups, or fewer groups and a single '::'."""
    groups = r"\w++(?::\w++)*+"
    return value.rlike(
        rf"^(?={_GLOBAL_UNICAST})(?:(?:\w++:){{7}}\w++|(?:{groups})?::{groups})$"
    )


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(14, 19) & F.call_function(
        "luhn_check", _extract_digits(value)
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_iban(value: Column) -> Column:
    """Validate the ISO 13616 checksum: with the first four characters moved last, mod 97 must be 1."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rearranged = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.+)", "$2$1")
    return (
        F.aggregate(
            F.regexp_extract_all(rearranged, F.lit("."), 0), F.lit(0), update_remainder
        )
        == 1
    )


def _is_ssn(value: Column) -> Column:
    return value.rlike("^(?!000|666|9)...-(?!00)..-(?!0000)")


_DIGIT = "[0-9]"
_MAILBOX = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_AT = r" ?[\[(](?i:at)[\])] ?"
_DOT = r"(?:\.| ?[\[(](?i:dot)[\])] ?)"
_GLOBAL_UNICAST = r"[23]\p{XDigit}{3}:"
_CAPITALIZED = r"\p{Lu}\p{Ll}{1,24}+"
_GIVEN = _build_alternation(lists.GIVEN_NAMES)
_FAMILY = _build_alternation(lists.FAMILY_NAMES)
_TITLE = _build_alternation(lists.TITLES)
_NOT_NAME = _build_alternation(lists.NAME_STOPWORDS)
_EMAIL_OPTIONS = {
    "layout": r"[\]). ][A-Za-z]{2,6}$",
    "listed": rf"[@\]) ]{_build_alternation(lists.MAIL_PROVIDERS)}\b",
    "public": rf"^{_build_alternation(lists.ROLE_MAILBOXES)}[@\[( ]",
}
# A checksum is stronger evidence than a range check: real numbers always pass and few others do.
_CHECKSUM_PRIOR = {"check": 0.97}
_CARD_GROUPS = r"[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"
_CARD_OPTIONS = {
    "check": _is_card,
    # Any number can be written without separators, so only grouped digits indicate a card.
    "layout": f"^(?=.{{4}}[ -]){_CARD_GROUPS}$",
    "listed": f"^{_build_alternation(lists.CARD_PREFIXES)}",
    "public": f"^(?!{_build_alternation(lists.CARD_PREFIXES)})",
    "trusts": _CHECKSUM_PRIOR,
}

# Spans with the same start are sorted in this order, so formats of one kind must stay adjacent.
PII_FORMATS = (
    PiiFormat(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_LABEL}(?:\.{_LABEL})++",
        needs="@",
        base=True,
        **_EMAIL_OPTIONS,
    ),
    PiiFormat(
        "email",
        rf"(?<!{_MAILBOX}){_MAILBOX}++{_AT}{_LABEL}(?:{_DOT}{_LABEL})++",
        needs=r"[\[(][Aa][Tt][\])]",
        **_EMAIL_OPTIONS,
    ),
    PiiFormat(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        needs=_DIGIT,
        base=True,
        check=_has_valid_octets,
        public=f"^{_build_alternation(lists.LOCAL_NETWORKS)}",
    ),
    PiiFormat(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+",
        needs=r":\p{XDigit}{0,4}+:",
        check=_is_ipv6,
        public=f"^(?!{_GLOBAL_UNICAST})",
    ),
    PiiFormat(
        "card", "[0-9](?:[ -]?[0-9]){12,}+", needs=_DIGIT, base=True, **_CARD_OPTIONS
    ),
    # A card next to other digits, such as its expiry date, which the base format reads as one number.
    PiiFormat(
        "card",
        rf"(?<![0-9])(?:(?={_CARD_GROUPS}[ -][0-9])|(?<=[0-9][ -]))"
        r"(?:[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
        needs=_DIGIT,
        **_CARD_OPTIONS,
    ),
    PiiFormat(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs=_DIGIT,
        base=True,
        check=_is_phone,
        layout=r"^\+[0-9]{1,3}(?:[ .-]\(?[0-9]{2,5}\)?){2,5}$",
        listed=rf"^\+{_build_alternation(lists.CALLING_CODES)}[ (.-].{{6,18}}$",
    ),
    PiiFormat(
        "phone",
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|\b0[0-9]{2,4}[ /][0-9]{6,8}",
        needs=_DIGIT,
        layout=r"^\(?[2-9][0-9]{2}\D++[2-9][0-9]{2}\D",
        public=rf"^\(?{_build_alternation(lists.TOLL_FREE)}",
    ),
    PiiFormat("ssn", "[0-9]{3}-[0-9]{2}-[0-9]{4}", needs=_DIGIT, check=_is_ssn),
    PiiFormat(
        "iban",
        "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: [0-9]{1,3})?)",
        needs=_DIGIT,
        check=_is_iban,
        listed=f"^{_build_alternation(lists.IBAN_COUNTRIES)}",
        trusts=_CHECKSUM_PRIOR,
    ),
    PiiFormat(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        needs=_DIGIT,
        listed=f"^{_build_alternation(lists.KEY_PREFIXES)}",
    ),
    PiiFormat(
        "address",
        rf"[0-9]{{1,5}}+(?: {_CAPITALIZED}){{2,3}}",
        needs=_DIGIT,
        listed=rf" .+ {_build_alternation(lists.STREET_TYPES)}\b",
    ),
    PiiFormat(
        "name",
        # The gazetteer is checked only after two capitalized words have matched.
        rf"(?={_CAPITALIZED} \p{{Lu}})(?!(?:{_TITLE}|{_NOT_NAME}) |\S++ {_GIVEN} \p{{Lu}})"
        rf"{_CAPITALIZED}(?: \p{{Lu}}\.)? {_CAPITALIZED}",
        listed=f"^{_GIVEN} | {_FAMILY}$",
        public=f" {_NOT_NAME}$",
    ),
)

# Context keywords that typically precede each kind of PII.
CUES = {
    "email": "contact e-mail email mail mailto write".split(),
    "ip": "address client host ip login".split(),
    "card": "amex card carte credit debit kreditkarte mastercard tarjeta visa".split(),
    "phone": "call cell fax mobile phone tel telefon teléfono téléphone".split(),
    "ssn": "security ssn".split(),
    "iban": "account compte cuenta iban konto".split(),
    "secret": "api_key apikey bearer key passwd password secret token".split(),
    "address": "address deliver lives resides ship".split(),
    "name": [*lists.TITLES, "name", "regards", "signed", "sincerely"],
}

_PLACEHOLDER_PATTERN = r"^\W*+(\w)(?:\W*+\1){5,}+$|^(\S++) \2$|^123-45-6789$"


def _matches(text: Column, pattern: str | None) -> Column:
    return text.rlike(pattern) if pattern else F.lit(False)


def _follows_cue(found: Column, cues: Iterable[str]) -> Column:
    """Check whether a cue precedes the candidate, allowing filler words such as "number is"."""
    filler = _build_alternation(["at", "is", "me", "no", "number", "on", "to", "us"])
    return found.before.rlike(
        rf"(?U)\b{_build_alternation(cues)}(?:\W++{filler}){{0,2}}\W{{1,6}}$"
    )


def _vote(is_non_pii: Column, is_pii: Column) -> Column:
    return F.when(is_non_pii, -1).when(is_pii, 1).otherwise(0)


def _vote_by_check(form: PiiFormat, found: Column) -> Column:
    return F.when(form.check(found.value), 1).otherwise(-1) if form.check else F.lit(0)


def _vote_by_layout(form: PiiFormat, found: Column) -> Column:
    return _vote(
        found.value.rlike(_PLACEHOLDER_PATTERN), _matches(found.value, form.layout)
    )


def _vote_by_gazetteer(form: PiiFormat, found: Column) -> Column:
    return _vote(_matches(found.value, form.public), _matches(found.value, form.listed))


def _vote_by_cue(form: PiiFormat, found: Column) -> Column:
    return _vote(
        _follows_cue(found, lists.NON_PII_CUES), _follows_cue(found, CUES[form.kind])
    )


def _vote_by_boundaries(form: PiiFormat, found: Column) -> Column:
    """Vote against a candidate that is embedded in a longer word or number."""
    is_embedded = found.before.rlike(r"(?U)(?:\w|\d[.-])\z") | found.after.rlike(
        r"(?U)^(?:\w|[.-]\d)"
    )
    return -is_embedded.cast("int")


LABELERS = {
    "check": Labeler(_vote_by_check, 0.85),
    "layout": Labeler(_vote_by_layout, 0.8),
    "gazetteer": Labeler(_vote_by_gazetteer, 0.85),
    "cue": Labeler(_vote_by_cue, 0.93),
    "borders": Labeler(_vote_by_boundaries, 0.95),
}


def candidates(text: Column) -> Column:
    """Return each format's leftmost non-overlapping matches in a non-null text.

    Each candidate has its format index `form`, its zero-based `start` in code points, its `value`,
    the context `before` and `after`, a `base` span flag, and the labelers' `votes`.
    """
    exprs_by_prefilter: dict[str | None, list[Column]] = {}
    for form_idx, form in enumerate(PII_FORMATS):
        exprs_by_prefilter.setdefault(form.needs, []).append(
            _label_candidates(text, form_idx, form)
        )
    return F.concat(
        *(
            F.when(text.rlike(prefilter or ""), F.concat(*exprs)).otherwise(F.array())
            for prefilter, exprs in exprs_by_prefilter.items()
        )
    )


def _label_candidates(text: Column, form_idx: int, form: PiiFormat) -> Column:
    def apply_labelers(found: Column) -> Column:
        is_base = (
            form.check(found.value) if form.base and form.check else F.lit(form.base)
        )
        return F.struct(
            F.lit(form_idx).alias("form"),
            *(
                found[name].alias(name)
                for name in ("start", "value", "before", "after")
            ),
            is_base.alias("base"),
            F.array(
                *(labeler.vote(form, found) for labeler in LABELERS.values())
            ).alias("votes"),
        )

    return F.transform(_locate_matches(text, form.pattern), apply_labelers)


def _locate_matches(text: Column, pattern: str) -> Column:
    """Return the matches with their offsets, computed from the cumulative match and gap lengths."""

    def add_offsets(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, idx: Column) -> Column:
            return F.struct(
                (end - F.length(values[idx])).alias("start"),
                values[idx].alias("value"),
                F.right(gaps[idx], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[idx + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        lengths = F.transform(
            values, lambda value, idx: F.length(gaps[idx]) + F.length(value)
        )
        ends = running(lengths, lambda length, acc: length + F.coalesce(acc, F.lit(0)))
        return F.transform(ends, build_match)

    def locate(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: add_offsets(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate)
