"""Context-aware redaction rules for the 18 HIPAA Safe Harbor identifier types.

The types are defined in 45 CFR 164.514(b)(2). States, years, ages below 90 and institution names
are not identifiers and are preserved. The rules match values that have a distinctive format or
follow a cue word; names with neither require the trained tagger.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, coalesce, concat, lit, regexp_replace, when

from wardlake.functions import identifiers


class Rule(NamedTuple):
    """A regex rule that replaces ``value`` where it follows ``cue``, preserving the cue.

    Trying a long pattern at every position is slow, so optional prefilters run first. They must
    hold for every match: the text contains one of ``literals`` and a match for ``hint``, and the
    match begins at a position that satisfies ``start``.
    """

    value: str
    cue: str = ""
    literals: Sequence[str] = ()
    hint: str = ""
    start: str = ""

    def apply(self, text: Column, replacement: str) -> Column:
        """Replace every matched value in ``text``. In ``replacement``, ``$2`` is the value."""
        pattern = f"{self.start}({self.cue})({self.value})"
        replaced = regexp_replace(text, pattern, f"$1{replacement}")
        if self.hint:
            replaced = when(text.rlike(self.hint), replaced)
        if self.literals:
            replaced = when(reduce(or_, map(text.contains, self.literals)), replaced)
        return coalesce(replaced, text)


def _any_of(*patterns: str) -> str:
    return f"(?:{'|'.join(patterns)})"


# Suffixes of institution names, then all terms that indicate an institution or one of its units.
_INSTITUTION_SUFFIX = (
    r"(?:Hospital|Clinic|Center|Centre|Institute|University|College|School|Pharmacy"
    r"|Laboratory|Laboratories|Hospice|Infirmary)\b"
)
_INSTITUTION = _any_of(
    _INSTITUTION_SUFFIX, r"(?:Medical|Health|Department|Services|Unit)\b"
)
# Terms that end a person's name because they start a ward name or the next form field.
_NON_NAME_TERMS = _any_of(
    _INSTITUTION,
    r"(?:Emergency|Intensive|Care|Record|Education|DOB|MRN|SSN|ID|MD|RN|NP)\b",
    r"(?:Ward|Room|Bed) \d",
)
_WORD = r"\p{Lu}[\p{L}\p{M}'’-]*+"
# Anchor rules without a cue to the start of a word, or of a run of capitalised words, so that a
# very long one is scanned once rather than from every position within it.
_WORD_START = r"(?=\p{Lu})(?<![\p{L}\p{M}'’-])"
_RUN_START = _WORD_START + r"(?>(?<=\n|[.,:] )|(?<!\b\p{Lu}[\p{L}'’-]{0,40} ))"
_INITIAL = r"\p{Lu}\. "
_PARTICLE = r"(?:van|von|de|da|del|der|la|bin|al) "
# Any number of capitalised words and initials.
_PERSON = (
    rf"(?!{_NON_NAME_TERMS})(?:{_INITIAL}(?=\p{{Lu}}))*+{_WORD}"
    rf"(?: (?:{_INITIAL}|{_PARTICLE}){{0,3}}(?!{_NON_NAME_TERMS}){_WORD})*+"
)
# After an all-caps cue, capitalisation doesn't show where a name ends, so defer to the tagger.
_AFTER_ALL_CAPS = r"(?<=\p{Lu}{2} )"
_NOT_AN_INSTITUTION = rf"(?!(?:St\. )?(?:{_WORD} ){{0,3}}{_INSTITUTION})"
_MONTH = _any_of(
    identifiers.MONTH, r"(?:Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sept?|Oct|Nov|Dec)\b\.?"
)
_DAY = r"(?:[12]\d|3[01]|0?[1-9])(?:st|nd|rd|th)?\b"
_YEAR = r"(?:19|20)\d\d\b"
_STREET_SUFFIX = r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Ct|Way|Place|Terrace)\b"
_SHORT_MONTH = "(?i:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_AGE_OVER_89 = r"(?:9\d|[1-9]\d\d+)"
_NOT_A_MEASUREMENT = (
    r"(?![.,/:-]?\d| ?(?:%|°|(?i:kg|lbs?|cm|mg|ml|mmHg|bpm|days|hours|minutes)\b))"
)

# Cue words that precede a number or code, keyed by identifier type.
CODE_CUES = {
    "telephone number": "phone|tel|mobile|cell|pager",
    "fax number": "fax",
    "social security number": "SSN|social security",
    "medical record number": "MRN|medical record|chart",
    "health plan number": "health plan|insurance|policy|member|subscriber|Medicare|Medicaid",
    "account number": "account|acct|invoice|claim",
    "certificate or licence number": "licen[cs]e|certificate|passport|DEA|NPI",
    "vehicle identifier": "plate|VIN|registration",
    "device identifier": "serial|S/N|device|implant|UDI|IMEI",
    "biometric identifier": "(?:fingerprint|voiceprint|retinal?|iris|DNA)(?: scan| template)?",
    "other unique identifier": "ID|identifier|badge|case|specimen|accession",
}
_CODE_CUE = rf"\b(?i:{_any_of(*CODE_CUES.values())}(?: (?:number|no\.?|ID|code))?(?: is)?)[ :#]+"
_CODE = r"(?=[A-Za-z-]*+\d)[A-Za-z0-9](?:[A-Za-z0-9-]{3,}[A-Za-z0-9]|\d{3})\b"

_TITLES = r"\b(?:Dr|Mr|Mrs|Ms|Mx|Miss|Prof|Nurse|Patient|Pt)\.? "
_CREDENTIALS = (", MD", ", DO", ", RN", ", NP", ", PhD")
_PERSON_CUES = (
    r"\b(?i:wife|husband|partner|spouse|son|daughter|mother|father|sister|brother|friend"
    r"|neighbou?r|guardian|caregiver|next of kin|name is|named|name)[:,]? "
)
_AGENT_CUES = r"\b(?i:signed|seen) by "
_PERSON_VERBS = (
    r"(?:was|is) (?:admitted|discharged|seen|transferred|referred|sent home)"
    r"|presented|presents|complains|complained|came in"
)
_PLACE_CUES = (
    r"\b(?i:(?:lives|lived|living|resides|works|born|home) in|resident of|moved to"
    r"|(?:moved|admitted|comes) from) "
)

# Applied in order, from the most specific pattern to the least.
RULES = {
    "web address": Rule(
        r"(?:https?://|www\.)\S*[^\s.,;:!?)]", literals=["://", "www."]
    ),
    "email address": Rule(identifiers.EMAIL, literals=["@"]),
    "photograph": Rule(
        r"(?<![\w/\\-])[\w/\\-]++\.(?i:jpe?g|png|gif|heic|tiff?|bmp)\b",
        literals=[f".{letter}" for letter in "jpghtbJPGHTB"],
    ),
    "network or device address": Rule(
        _any_of(
            identifiers.IP_ADDRESS,
            r"\b\p{XDigit}{1,4}(?:(?::\p{XDigit}{1,4}){5,7}"
            r"|(?::\p{XDigit}{1,4}){0,5}:(?::\p{XDigit}{1,4}){1,6})\b",
        ),
        start=r"(?=\p{XDigit}{1,4}[.:])",
        hint=r"[.:]\p{XDigit}{0,4}[.:]\p{XDigit}",
    ),
    "telephone or fax number": Rule(
        r"(?<!\d)(?:\+\d{1,3}[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"(?: ?(?:x|ext\.? ?)\d{1,5})?(?!\d)|\+\d(?: ?\d){7,14}",
        start=r"(?=[0123456789(+])",
    ),
    "announced number or code": Rule(
        _CODE, _CODE_CUE, start=r"(?<![a-z])(?=\p{Alpha})"
    ),
    "social security number": Rule(
        r"(?<![\d-])\d{3}[- ]\d{2}[- ]\d{4}(?!\d)", hint=r"\d[- ]\d\d[- ]\d{4}"
    ),
    "other unique number or code": Rule(
        r"\b(?=[A-Z\p{XDigit}])(?<!\b(?i:lot|batch|model|form)(?::| no\.)? )"
        r"(?:\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
        r"|(?=[A-Z]{0,16}\d)[A-HJ-NPR-Z0-9]{17}|[A-Z]{1,5}-?\d{6,}|\d{9,})\b",
        start=r"(?<![a-z])(?=[A-Za-f0-9-]{7})",
    ),
    "date": Rule(
        r"\b"
        + _any_of(
            r"\d{4}[-/]\d\d[-/]\d\d(?!\d)",
            r"\d{1,2}/\d{1,2}/(?:\d{4}|\d\d)\b",
            rf"\d{{1,2}}[-.]\d{{1,2}}[-.]{_YEAR}",
            rf"\d{{1,2}}[-/]?{_SHORT_MONTH}[-/]?(?:\d{{4}}|\d\d)\b",
            rf"{_DAY} (?:of )?{_MONTH}(?:,? {_YEAR})?",
            rf"{_MONTH}(?: {_DAY}(?:,? {_YEAR})?|(?=,? {_YEAR}))",
        ),
        start="(?=[0123456789JFMASOND])",
    ),
    "date without a year": Rule(
        rf"(?:1[0-2]|0?[1-9])/{_DAY}(?! (?:tab|dose|strength|NS))",
        r"\b(?:on|since|until) ",
        literals=["/"],
        hint=r"/(?<=[nel] \d\d?/)\d",
    ),
    "age over 89": Rule(
        rf"\b{_AGE_OVER_89}(?=(?i:[- ](?:years?|yrs?)[- ]old| ?y/?o\b))",
        start=r"(?=\d)",
        hint=r"\d\d[- ]?[yY]",
    ),
    "announced age over 89": Rule(
        rf"{_AGE_OVER_89}\b{_NOT_A_MEASUREMENT}",
        r"\b(?i:aged?:?|(?:s?he|patient|who) is(?: now)?|turned) ",
        hint=r"\d\d(?<=(?i:age|ed|:|is|now) \d\d)",
    ),
    "street address": Rule(
        rf"\b(?:\d{{1,6}} (?:(?:{_WORD}\.?|\d+(?:st|nd|rd|th)) ){{1,3}}{_STREET_SUFFIX}"
        r"(?:\.?,? (?:Apt|Unit|Suite)\.? ?\w+)?|P\.? ?O\.? Box \d+)",
        start="(?=[0123456789P])",
    ),
    "town or county": Rule(
        rf"{_RUN_START}(?:{_WORD}(?: {_WORD})*+(?=, [A-Z]{{2}} \d{{5}}\b)"
        rf"|(?:(?!County\b){_WORD} )++County\b(?! {_WORD}))",
        hint=r"[,C](?: [A-Z]{2} \d{5}|ounty)",
    ),
    "ZIP code": Rule(
        r"\d{5}(?:-\d{4})?\b", r", [A-Z]{2} |\b(?i:zip(?: code)?):? ", hint=r" \d{5}"
    ),
    "name after a cue": Rule(
        rf"(?!{_TITLES}|{_AFTER_ALL_CAPS}){_PERSON}",
        _any_of(_TITLES, _PERSON_CUES),
        start=r"(?<![a-z])(?=\p{Alpha}{2,9}+[.:,]? [io\p{Lu}])",
    ),
    "name or place that may be an institution's": Rule(
        rf"(?!{_TITLES}|{_AFTER_ALL_CAPS}|[A-Z]{{2,3}}\b){_NOT_AN_INSTITUTION}{_PERSON}",
        _any_of(_AGENT_CUES, _PLACE_CUES),
        start=r"(?<![a-z])(?=\p{Alpha}{4,8}+ \p{Alpha}{2,4}+ \p{Lu})",
        hint=r" (?=\p{Lu})(?<=(?i:by|in|of|to|from) )",
    ),
    "name before a credential": Rule(
        rf"{_RUN_START}{_PERSON}(?={_any_of(*_CREDENTIALS)}\b)", literals=_CREDENTIALS
    ),
    "name as a subject": Rule(
        rf"{_RUN_START}(?!{_TITLES}|(?:The|This|Our|Today|Yesterday)\b)"
        rf"{_WORD},? {_PERSON}(?= (?:{_PERSON_VERBS})\b)",
        hint=f" (?:{_PERSON_VERBS})",
    ),
}

# Institution names and times of day, which a tagger can mistake for identifiers.
ALLOWLIST_PATTERN = r"(?=[\p{Lu}\d])" + _any_of(
    rf"{_WORD_START}(?:{_WORD} ){{0,3}}{_INSTITUTION_SUFFIX}",
    r"\b\d\d?(?::\d\d){1,2}\b",
)

# Markers are Unicode noncharacters, reserved for internal use. The running sum of marker values
# before a token is positive inside an identifier, and otherwise negative in an allowlisted span.
_REMOVE, _END_REMOVE, _KEEP, _END_KEEP = "\ufdd0\ufdd1\ufdd2\ufdd3"
SPAN_MARKERS = {_REMOVE: 2, _END_REMOVE: -2, _KEEP: -1, _END_KEEP: 1}


def _apply_rules(text: Column | str, replacement: str) -> Column:
    # Each rule references its input several times. As a lambda argument, it is evaluated once.
    def apply_rule(acc: Column, rule_index: Column) -> Column:
        results = (rule.apply(acc, replacement) for rule in RULES.values())
        return coalesce(
            *(when(rule_index == i, result) for i, result in enumerate(results))
        )

    return aggregate(lit(list(range(len(RULES)))), concat(text, lit("")), apply_rule)


def redact_safe_harbor(text: Column | str) -> Column:
    """Redact every match of ``RULES`` in ``text``."""
    return _apply_rules(text, identifiers.REDACTED)


def mark_safe_harbor(text: Column | str) -> Column:
    """Wrap identifiers and allowlisted spans in ``text`` with ``SPAN_MARKERS``.

    The marked words are preserved because the tagger needs them as context for nearby tokens.
    """
    unmarked = regexp_replace(text, f"[{''.join(SPAN_MARKERS)}]", "")
    marked = _apply_rules(unmarked, f"{_REMOVE}$2{_END_REMOVE}")
    return regexp_replace(marked, ALLOWLIST_PATTERN, f"{_KEEP}$0{_END_KEEP}")
