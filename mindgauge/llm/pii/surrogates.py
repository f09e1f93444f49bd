"""Generate labelled training data by injecting synthetic PII into an unlabelled corpus.

The corpus provides the background text. An injected value that requires a cue appears once with
it and may then repeat without it, which trains the skip edges. Decoys are unannotated negative
examples with the same shapes, injected either without a cue or after an unrelated one.
"""

import random
import string
from collections.abc import Iterator

from mindgauge.llm.pii.mentions import CUES
from mindgauge.llm.pii.patterns import is_card_number

_ENTITIES_PER_TEXT = 8
_CUED_KINDS = ("name", "phone", "secret", "account")
_KINDS = ("name", "name", "card", "email", "ip", *_CUED_KINDS)

# (prefix, value, kind), where kind is None for non-PII.
_Mention = tuple[str, str, str | None]


def inject_surrogates(text: str) -> tuple[str, list[tuple[str, int, int]]]:
    """Insert surrogates and decoys between words, and return the new text and surrogate spans."""
    rng = random.Random(text)
    parts: list[_Mention] = [(word, "", None) for word in text.split(" ")]
    for kind in rng.choices(_KINDS, k=_ENTITIES_PER_TEXT):
        for mention in (
            *_generate_entity_mentions(kind, rng),
            *_generate_decoy_mentions(kind, rng),
        ):
            position = rng.randint(0, len(parts))
            # Only name spans extend to an adjacent capitalised word.
            spacer = rng.choice(["and", "and" if kind == "name" else "Also"]), "", None
            parts[position:position] = [spacer, mention, spacer]
    spans, start = [], 0
    for prefix, value, kind in parts:
        if kind:
            spans.append((kind, start + len(prefix), start + len(prefix) + len(value)))
        start += len(prefix) + len(value) + 1
    return " ".join(prefix + value for prefix, value, _ in parts), spans


def _generate_entity_mentions(kind: str, rng: random.Random) -> Iterator[_Mention]:
    full_form, short_form = _random_value(kind, rng)
    if kind not in _CUED_KINDS:
        prefix = ""
    elif kind == "phone" and rng.random() < 0.4:
        prefix = ""
        full_form = f"+{rng.randint(1, 99)} {full_form}"
    elif kind == "name" and rng.random() < 0.6:
        prefix = rng.choice(CUES["title"].split()).title() + rng.choice([" ", ". "])
    else:
        cue = rng.choice(CUES[kind].split())
        prefix = rng.choice([cue, cue.title()]) + rng.choice([" ", ": ", " = ", " is "])
    yield prefix, full_form, kind
    for _ in range(rng.choice([0, 1, 1, 2, 4])):
        yield rng.choice(["", ". "]), rng.choice([full_form, short_form]), kind


def _generate_decoy_mentions(kind: str, rng: random.Random) -> Iterator[_Mention]:
    if kind not in _CUED_KINDS:
        numbers = (
            _random_digits(rng.choice([2, 4, 13, 16, 22]), rng) for _ in range(100)
        )
        value = next(number for number in numbers if not is_card_number(number))
    else:
        value = rng.choice(_random_value(kind, rng))
    if rng.random() < 0.3:
        yield rng.choice(CUES[rng.choice(_CUED_KINDS)].split()) + ". ", value, None
    if kind == "name" and rng.random() < 0.3:
        yield rng.choice(CUES[rng.choice(_CUED_KINDS[1:])].split()) + " ", value, None
    for _ in range(rng.choice([1, 1, 2, 3, 6])):
        yield rng.choice(["", ". "]), value, None


def _random_value(kind: str, rng: random.Random) -> tuple[str, str]:
    """Return a random value of the given kind and a variant for repeat mentions."""
    if kind == "name":
        parts = [_random_pseudoword(rng) for _ in range(rng.choice([1, 2, 2, 3]))]
        return " ".join(parts), rng.choice(parts)
    if kind == "email":
        return (address := f"{_random_pseudoword(rng).lower()}@mail.example"), address
    if kind == "ip":
        return (address := f"192.0.2.{rng.randrange(256)}"), address
    if kind == "phone":
        separator = rng.choice(" -.")
        groups = [_random_digits(size, rng) for size in (3, 3, 4)]
        return separator.join(groups), "-".join(groups[1:])
    if kind == "card":
        prefix = _random_digits(15, rng)
        number = next(
            prefix + digit for digit in string.digits if is_card_number(prefix + digit)
        )
        return ".".join(number[start : start + 4] for start in range(0, 16, 4)), number
    code = "".join(
        rng.choices(string.ascii_letters, k=rng.randint(5, 30))
    ) + _random_digits(2, rng)
    value = (
        code
        if kind == "secret"
        else rng.choice([code, _random_digits(9, rng), _random_digits(20, rng)])
    )
    return value, value


def _random_digits(length: int, rng: random.Random) -> str:
    return "".join(rng.choices(string.digits, k=length))


def _random_pseudoword(rng: random.Random) -> str:
    syllables = range(rng.randint(2, 4))
    return "".join(
        rng.choice("bdgklmnprstvz") + rng.choice("aeiou") for _ in syllables
    ).title()
