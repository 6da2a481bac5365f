"""Detection patterns, validation and format-preserving pseudonymization for each PII type.

Each format function takes the matched text and ``move(tweak, rank, size)``, a permutation of ranks. It returns
another valid value in the same format, or None if the match fails validation.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from datetime import date

PermuteFn = Callable[[str, int, int], int]

_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_PATTERN = "|".join(dict.fromkeys([*_MONTHS, *(name[:3] for name in _MONTHS)]))
_YEAR_PATTERN = "(?:19|20)[0-9]{2}"
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SOCIAL_SECURITY_AREAS = [area for area in range(1, 900) if area != 666]
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "àáâãäåæçèéêëìíîïñòóôõöøùúûüý",
)
_ALPHABET_BY_CHAR = {
    character: alphabet for alphabet in _ALPHABETS for character in alphabet
}
_DIGIT_PATTERN = re.compile("[0-9]")
_NUMBER_PATTERN = re.compile("[0-9]+")
_ORDINAL_SUFFIX_PATTERN = "(?:st|nd|rd|th)?"
# Country codes from the IBAN registry, grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}


def email(text: str, move: PermuteFn) -> str:
    """Pseudonymize an email's Latin letters and digits case-insensitively, preserving other characters and the TLD."""
    prefix, dot, tld = text.rpartition(".")
    lowercased = "".join(
        character.lower() if character.lower() in _ALPHABET_BY_CHAR else character
        for character in prefix
    )
    recased = (
        new.upper() if old.isupper() else new
        for old, new in zip(prefix, _permute_characters("email", lowercased, move))
    )
    return "".join(recased) + dot + tld


def iban(text: str, move: PermuteFn) -> str | None:
    """Pseudonymize an IBAN that passes the mod-97 check, preserving the country and recomputing the check digits."""
    normalized = text.replace(" ", "")
    country, account = normalized[:2], normalized[4:]
    if not 11 <= len(account) <= 30 or normalized[2:4] != _iban_check_digits(
        country, account
    ):
        return None
    account = _permute_characters(f"iban {country}", account, move)
    characters = iter(country + _iban_check_digits(country, account) + account)
    return "".join(old if old == " " else next(characters) for old in text)


def card(text: str, move: PermuteFn) -> str | None:
    """Pseudonymize a Luhn-valid card number, preserving the first (network) digit and recomputing the check digit."""
    digits = "".join(_DIGIT_PATTERN.findall(text))
    return (
        None
        if _luhn_error(digits)
        else _replace_digits(text, _permute_card_digits(digits, move))
    )


def mistyped_card(text: str, move: PermuteFn) -> str | None:
    """Pseudonymize a card number with a valid network and length but a bad Luhn checksum, preserving the Luhn error."""
    digits = "".join(_DIGIT_PATTERN.findall(text))
    return (
        _replace_digits(text, _permute_card_digits(digits, move))
        if _luhn_error(digits)
        else None
    )


def social_security(text: str, move: PermuteFn) -> str | None:
    """Pseudonymize a US Social Security number whose area, group and serial are in the issuable ranges."""
    parts = _permute_values(
        "ssn",
        _extract_numbers(text),
        [_SOCIAL_SECURITY_AREAS, range(1, 100), range(1, 10_000)],
        move,
    )
    return parts and "{:03}-{:02}-{:04}".format(*parts)


def phone(text: str, move: PermuteFn) -> str | None:
    """Pseudonymize a phone number of 8 to 15 digits.

    North American numbers map to the same pseudonym with or without the leading 1. Other international numbers keep
    their first two digits, which preserves the country or region.
    """
    digits = "".join(_DIGIT_PATTERN.findall(text))
    if not 8 <= len(digits) <= 15:
        return None
    prefix_length = (
        1 if text.startswith("+1") else 2 if text.startswith("+") else len(digits) - 10
    )
    return _replace_digits(
        text,
        digits[:prefix_length]
        + _permute_characters("phone", digits[prefix_length:], move),
    )


def ip_address(text: str, move: PermuteFn) -> str | None:
    """Pseudonymize an IPv4 address (octets up to 255, no leading zeros), preserving each octet's digit count."""
    domains = [_OCTETS_BY_WIDTH[len(octet)] for octet in text.split(".")]
    octets = _permute_values("ip", _extract_numbers(text), domains, move)
    return octets and ".".join(map(str, octets))


def calendar_date(text: str, move: PermuteFn) -> str | None:
    """Pseudonymize a valid date from 1900 to 2099. A date maps to the same replacement in every format.

    When the year comes last, slash-separated dates are parsed month-first where possible, and dot- or dash-separated
    dates day-first.
    """
    tokens = re.split(r"(\w+)", text)
    fields = tokens[1::2]
    is_month_first = fields[0].isalpha() or (tokens[2] == "/" and int(fields[0]) <= 12)
    field_order = (
        "ymd"
        if re.fullmatch(_YEAR_PATTERN, fields[0])
        else "mdy" if is_month_first else "dmy"
    )
    year, month, day = (fields[field_order.index(part)] for part in "ymd")
    day, is_ordinal = day.rstrip(string.ascii_lowercase), not day.isdigit()
    month_names = _MONTHS if len(month) > 3 else [name[:3] for name in _MONTHS]
    try:
        old_date = date(
            int(year),
            month_names.index(month) + 1 if month.isalpha() else int(month),
            int(day),
        )
    except ValueError:
        return None
    new_date = date.fromordinal(
        *_permute_values("date", [old_date.toordinal()], [_DATE_ORDINALS], move)
    )
    width = 1 + day.startswith("0") if month.isalpha() else min(len(day), len(month))
    month = (
        month_names[new_date.month - 1]
        if month.isalpha()
        else f"{new_date.month:0{width}}"
    )
    day = (
        f"{new_date.day:0{width}}{_ordinal_suffix(new_date.day) if is_ordinal else ''}"
    )
    tokens[1::2] = [
        {"y": str(new_date.year), "m": month, "d": day}[part] for part in field_order
    ]
    return "".join(tokens)


def _build_iban_pattern() -> str:
    """Build the IBAN regex. Space-grouped IBANs end at their country's length, so a trailing word like BIC is excluded."""
    grouped_patterns = []
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items():
        num_groups, remainder = divmod(length - 4, 4)
        last_group = f" [A-Z0-9]{{{remainder}}}" if remainder else ""
        grouped_patterns.append(
            f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: [A-Z0-9]{{4}}){{{num_groups}}}{last_group}"
        )
    fallback_pattern = (
        "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
    )
    return f"(?=[A-Z]{{2}}[0-9])(?:{'|'.join([*grouped_patterns, fallback_pattern])})"


# Regex and format function per PII type. If several match at the same position, the first valid one takes precedence.
PII_FORMATS: dict[str, tuple[str, Callable[[str, PermuteFn], str | None]]] = {
    "email": (r"\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}", email),
    "iban": (_build_iban_pattern(), iban),
    "ip_address": (r"(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.[0-9])", ip_address),
    "card": (
        r"(?<![0-9]\.)[2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})",
        card,
    ),
    "mistyped_card": (
        r"(?<![0-9]\.)[45][0-9]{3}(?:[0-9]{12}|(?:[ -][0-9]{4}){3})",
        mistyped_card,
    ),
    "social_security": (r"[0-9]{3}-[0-9]{2}-[0-9]{4}", social_security),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?[0-9]{3}[ .-]|[0-9]{3}[ .-][0-9]{3}[.-])[0-9]{4}"
        r"|\+[1-9](?:[ -]?\(?[0-9]\)?){6,13}[ -]?[0-9]",
        phone,
    ),
    "date": (
        rf"{_YEAR_PATTERN}[-/.][0-9]{{1,2}}[-/.][0-9]{{1,2}}|[0-9]{{1,2}}[-/.][0-9]{{1,2}}[-/.]{_YEAR_PATTERN}"
        rf"|[0-9]{{1,2}}{_ORDINAL_SUFFIX_PATTERN} (?:{_MONTH_PATTERN}),? {_YEAR_PATTERN}|(?:{_MONTH_PATTERN})\.? [0-9]{{1,2}}{_ORDINAL_SUFFIX_PATTERN},? {_YEAR_PATTERN}",
        calendar_date,
    ),
}


def _permute_values(
    tweak: str, values: Sequence, domains: Sequence[Sequence], move: PermuteFn
) -> list | None:
    """Permute ``values`` as one mixed-radix number over ``domains``. Return None if a value is outside its domain."""
    rank = 0
    for value, domain in zip(values, domains):
        if value not in domain:
            return None
        rank = rank * len(domain) + domain.index(value)
    rank = move(tweak, rank, math.prod(map(len, domains)))
    permuted = []
    for domain in reversed(domains):
        rank, index = divmod(rank, len(domain))
        permuted.append(domain[index])
    return permuted[::-1]


def _permute_characters(tweak: str, text: str, move: PermuteFn) -> str:
    return "".join(
        _permute_values(
            tweak,
            text,
            [_ALPHABET_BY_CHAR.get(character, character) for character in text],
            move,
        )
    )


def _extract_numbers(text: str) -> list[int]:
    return [int(number) for number in _NUMBER_PATTERN.findall(text)]


def _replace_digits(text: str, digits: str) -> str:
    digit_iter = iter(digits)
    return _DIGIT_PATTERN.sub(lambda _: next(digit_iter), text)


def _permute_card_digits(digits: str, move: PermuteFn) -> str:
    payload = digits[0] + _permute_characters(f"card {digits[0]}", digits[1:-1], move)
    return f"{payload}{(_luhn_error(digits) - _luhn_error(payload + '0')) % 10}"


def _luhn_error(digits: str) -> int:
    """Return the last digit minus the correct Luhn check digit, modulo 10."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _ordinal_suffix(day: int) -> str:
    return "th" if 11 <= day <= 13 else {1: "st", 2: "nd", 3: "rd"}.get(day % 10, "th")


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02}"
