"""Regex-based column expressions for detecting PII and secrets in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    lit,
    regexp_extract,
    when,
)

from martwright.llm.corpus import matches

# Common given names, keyed by script and typically associated gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Anna Barbara Carmen Charlotte Claire Elena Elizabeth Emily Emma Hannah Isabel Jane "
        "Jennifer Julia Laura Linda Lucia Maria Marie Mary Olivia Patricia Sarah Sophie Susan"
    ).split(),
    ("latin", "male"): (
        "Andreas Antonio Carlos Charles Daniel David George Hans Henry Jacques James Javier John "
        "Joseph Juan Klaus Louis Michael Miguel Paul Peter Pierre Richard Robert Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_NAME_PATTERN = rf"\p{{Lu}}\p{{Ll}}{{1,30}}+(?:\p{{Lu}}\p{{Ll}}{{1,30}}+)?{_END}"
_TITLES = "Mr Mrs Ms Mx Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora".split()
_NAME_PREFIX_PATTERN = rf"(?:(?:{'|'.join(_TITLES)})\.?|{'|'.join(ALL_GIVEN_NAMES)})"
_PERSON_PATTERN = rf"(?=\p{{Lu}}){_START}{_NAME_PREFIX_PATTERN}(?: \p{{Lu}}\.)?(?:[ -](?:O')?{_NAME_PATTERN}){{1,3}}"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"

# Prefixes that identify a secret but are not redacted: a config key or an issuer's token prefix.
_SECRET_ASSIGNMENT_PATTERN = (
    r"(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|secret[_-]?key)"
    r"""["']? {0,3}(?:=|:(?= {0,3}(?:["']|\S{0,64}\d))) {0,3}["']?"""
)
_TOKEN_PREFIX_PATTERN = r"AKIA|ASIA|gh[opsu]_|sk_live_|xox[bp]-"

# Patterns by entity type. If several match, the first takes precedence.
_PATTERNS = {
    "secret": (
        rf"""{_SECRET_ASSIGNMENT_PATTERN}(?=[^\s"']{{0,64}}[\p{{L}}\d])[^\s"']{{6,}}+"""
        rf"|(?:{_TOKEN_PREFIX_PATTERN})[A-Za-z0-9][A-Za-z0-9-]{{15,}}+"
    ),
    "email": (
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+"
    ),
    "iban": rf"[A-Z]{{2}}\d\d(?: ?[A-Z0-9]{{4}}){{3,7}}(?: ?\d{{1,3}})?{_END}",
    "ip": rf"(?<!\d\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.?\d)",
    "card": r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})"
    + _END,
    "ssn": rf"\d{{3}}-\d\d-\d{{4}}{_END}",
    "phone": (
        rf"(?:\+?1[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[.-]\d{{4}}{_END}"
        rf"|\+\d(?:[ .()-]{{0,2}}\d){{7,14}}{_END}"
    ),
}
_STRUCTURED_PATTERN = rf"{_START}(?:{'|'.join(_PATTERNS.values())})"


def extract_person_names(text: Column) -> Column:
    """Extract the distinct words of person names that follow a title or start with a known given name."""
    words = matches(array_join(matches(text, _PERSON_PATTERN), " "), _NAME_PATTERN)
    return array_except(words, lit(_TITLES))


def mention_pattern(has_names: Column) -> Column:
    """Return the regex for candidate mentions, including all capitalised words if `has_names` is true."""
    return when(has_names, rf"{_STRUCTURED_PATTERN}|{_START}{_NAME_PATTERN}").otherwise(
        _STRUCTURED_PATTERN
    )


def classify_mention(match: Column, names: Column) -> Column:
    """Return the entity type of a `mention_pattern` match, or null for a word not in `names`."""
    name_type = when(match.isin(ALL_GIVEN_NAMES), "given_name").otherwise("name")
    entity_type = when(
        match.rlike(rf"^{_NAME_PATTERN}\z"),
        when(array_contains(names, match), name_type),
    )
    for label, pattern in _PATTERNS.items():
        entity_type = entity_type.when(match.rlike(rf"^(?:{pattern})\z"), label)
    return entity_type


def extract_mention_prefix(match: Column, entity_type: Column) -> Column:
    """Extract the prefix of a match that is not part of the entity. Only secrets have one."""
    prefix = regexp_extract(
        match,
        rf"^(?:{_SECRET_ASSIGNMENT_PATTERN})?(?:(?:{_TOKEN_PREFIX_PATTERN})(?=[A-Za-z0-9]))?",
        0,
    )
    return when(entity_type == "secret", prefix).otherwise("")
