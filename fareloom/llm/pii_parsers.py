"""Small deterministic parsers that expand an anchor into a PII span.

Each parser takes the text, the anchor's range and ``floor``, the end of the previous match of the
same kind. It returns None if the format does not match. Otherwise it returns
``(start, end, is_valid)``; the caller skips an invalid match entirely.
"""

import string
from collections.abc import Callable
from urllib.parse import parse_qsl

Extent = tuple[int, int, bool]
Parser = Callable[[str, int, int, int], Extent | None]

_DIGITS = frozenset(string.digits)
_CAPITALS_AND_DIGITS = _DIGITS | set(string.ascii_uppercase)
_ALPHANUMERIC = _DIGITS | set(string.ascii_letters)
_HOST_LABEL = _ALPHANUMERIC | set("-")
_MAILBOX = _ALPHANUMERIC | set("._%+-")
_PHONE_BODY = _DIGITS | set(" ().-")
_URL_BODY = _ALPHANUMERIC | set("-._~:/?#@!$&*+,;=%")
_KEYWORD_SEPARATORS = frozenset(" :#.=")

# URL query parameters that identify a person.
_PERSONAL_PARAMETERS = frozenset(
    {"email", "phone", "uid", "user", "user_id", "username"}
)


def parse_email(text: str, start: int, end: int, floor: int) -> Extent | None:
    """Parse an email address around an at-sign: a local part and a domain of two or more labels."""
    left = _run_start(text, start, _MAILBOX, floor)
    right = _groups_end(text, end, _HOST_LABEL, ".")
    return (left, right, True) if left < start and "." in text[end:right] else None


def parse_ip(text: str, start: int, end: int, floor: int) -> Extent | None:
    """Parse an IPv4 address at a digit followed by a dot; valid if no octet exceeds 255."""
    left = _run_start(text, start, _DIGITS, floor)
    right = _groups_end(text, left, _DIGITS, ".", max_groups=4)
    octets = [part.lstrip("0") for part in text[left:right].split(".")]
    if len(octets) < 4:
        return None
    return (
        left,
        right,
        all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def parse_card(text: str, start: int, end: int, floor: int) -> Extent:
    """Parse a card number starting at a digit, allowing single spaces or dashes as separators.

    The number is valid if it has 16 to 19 digits and passes the Luhn check.
    """
    right = _groups_end(text, start, _DIGITS, " -")
    digits = _extract_digits(text[start:right])
    return start, right, 16 <= len(digits) <= 19 and _passes_luhn(digits)


def parse_phone(text: str, start: int, end: int, floor: int) -> Extent | None:
    """Parse an international phone number starting at ``+<digit>``; valid with 8 to 15 digits."""
    body = text[end : _run_end(text, end, _PHONE_BODY)].rstrip(" ().-")
    if len(body) < 2:
        return None
    return start, end + len(body), 8 <= 1 + len(_extract_digits(body)) <= 15


def parse_url(text: str, start: int, end: int, floor: int) -> Extent:
    """Parse a URL starting at its scheme; valid if it has credentials or a PII query parameter."""
    body = text[end : _run_end(text, end, _URL_BODY)].rstrip(".,;:!?")
    location, _, query = body.partition("#")[0].partition("?")
    has_credentials = "@" in location.partition("/")[0]
    has_pii_param = any(
        name.lower() in _PERSONAL_PARAMETERS for name, _ in parse_qsl(query)
    )
    return start, end + len(body), has_credentials or has_pii_param


def parse_iban(text: str, start: int, end: int, floor: int) -> Extent | None:
    """Parse the longest sequence of groups after a keyword that forms a checksum-valid IBAN."""
    left = _value_start(text, start, end)
    if left is None:
        return None
    groups = text[left : _groups_end(text, left, _CAPITALS_AND_DIGITS, " ", 9)].split()
    while groups and not _is_iban("".join(groups)):
        groups.pop()
    return (left, left + len(" ".join(groups)), True) if groups else None


def parse_ssn(text: str, start: int, end: int, floor: int) -> Extent | None:
    """Parse a US Social Security number after a keyword; valid if it could have been issued."""
    left = _value_start(text, start, end)
    if left is None:
        return None
    right = _groups_end(text, left, _DIGITS, " -", max_groups=3)
    digits = _extract_digits(text[left:right])
    if len(digits) != 9:
        return None
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return left, right, 0 < area < 900 and area != 666 and group > 0 and serial > 0


def parse_account(text: str, start: int, end: int, floor: int) -> Extent | None:
    """Parse an account or passport number after a keyword; valid with 6 to 20 digits."""
    left = _value_start(text, start, end)
    if left is None:
        return None
    right = _groups_end(text, left, _CAPITALS_AND_DIGITS, "-")
    return (
        (left, right, 6 <= len(_extract_digits(text[left:right])) <= 20)
        if right > left
        else None
    )


def _run_start(text: str, pos: int, allowed: frozenset[str], floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _run_end(text: str, pos: int, allowed: frozenset[str]) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _groups_end(
    text: str,
    pos: int,
    allowed: frozenset[str],
    separators: str,
    max_groups: int | None = None,
) -> int:
    """Return the end offset of groups of ``allowed`` characters delimited by single separators."""
    end, n_groups = _run_end(text, pos, allowed), 1
    while pos < end < len(text) - 1 and n_groups != max_groups:
        if text[end] not in separators or text[end + 1] not in allowed:
            break
        end = _run_end(text, end + 1, allowed)
        n_groups = n_groups + 1
    return end


def _value_start(text: str, start: int, end: int) -> int | None:
    """Return the value's offset after a keyword, or None if the keyword is not a separate word."""
    pos = _run_end(text, end, _KEYWORD_SEPARATORS)
    return None if pos == end or (start and text[start - 1].isalnum()) else pos


def _extract_digits(text: str) -> str:
    return "".join(filter(_DIGITS.__contains__, text))


def _passes_luhn(digits: str) -> bool:
    undoubled = map(int, digits[::-2])
    doubled = map(int, digits[-2::-2])
    return (
        sum(undoubled) + sum(sum(divmod(2 * digit, 10)) for digit in doubled)
    ) % 10 == 0


def _is_iban(code: str) -> bool:
    if not (15 <= len(code) <= 34 and code[:2].isalpha() and code[2:4].isdigit()):
        return False
    return int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97 == 1
