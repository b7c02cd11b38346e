"""Generate synthetic training examples for a corpus without annotated spans.

Randomly generated entities and hard negatives are inserted into passages sampled from the corpus.
This lets the model learn the corpus's language without labelling any real personal data.
"""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from devicebook.llm.personal_data.semi_crf import Example

# Template syntax: {w} is a word, {W} a capitalised word, {b} a number up to 255, and {one|other} a choice. A key of
# `_ALPHABETS` followed by a length or length range, like {d3} or {x1-4}, expands to that many random characters.
_ALPHABETS = {
    "d": digits,
    "x": digits + "abcdef",
    "l": ascii_lowercase,
    "L": ascii_uppercase,
    "U": digits + ascii_uppercase,
    "a": digits + ascii_letters,
}
_PLACEHOLDER = re.compile(r"\{([^}]*)\}")
_DOMAIN = "{com|org|net|de|fr|es|edu}"
_MONTH = "{January|February|March|April|May|June|July|August|September|October|November|December}"
_DATES = (
    "19{d2}-{d2}-{d2}",
    "{d2}/{d2}/{19|20}{d2}",
    "{d1-2}.{d2}.19{d2}",
    f"{{d1-2}} {_MONTH} {{19|20}}{{d2}}",
)

# Each entry is (kind, context phrases, entity formats). In a phrase, _ is the placeholder for the entity.
_ENTITY_TEMPLATES = (
    (
        "email",
        ("_", "_", "email: _", "write to _", "<_>"),
        (
            f"{{w}}@{{w}}.{_DOMAIN}",
            f"{{w}}{{.|_|-|+}}{{w}}@{{w}}.{_DOMAIN}",
            f"{{w}}{{.|}}{{d1-4}}@{{w}}{{d0-1}}.{{w}}.{_DOMAIN}",
            f"{{w}} [at] {{w}} [dot] {_DOMAIN}",
            f"{{w}}.{{w}} [at] {{w}} [dot] {_DOMAIN}",
            f"{{w}} (at) {{w}} (dot) {_DOMAIN}",
            f"{{w}}{{(at)|[at]| @ }}{{w}}.{_DOMAIN}",
            f"{{w}} {{at|AT}} {{w}} {{dot|DOT}} {_DOMAIN}",
        ),
    ),
    (
        "ip",
        ("_", "_", "from _", "IP: _"),
        (
            "{b}.{b}.{b}.{b}",
            "{b}.{b}.{b}.{b}",
            "2001:{x3-4}:{x4}::{x1-4}:{x4}",
            ":".join(["{x4}"] * 8),
        ),
    ),
    (
        "card",
        ("_", "_", "card _", "Visa: _"),
        (
            "{d16}",
            "{d4} {d4} {d4} {d4}",
            "{d4}-{d4}-{d4}-{d4}",
            "{d4}.{d4}.{d4}.{d4}",
            "{d4} {d6} {d5}",
        ),
    ),
    (
        "phone",
        ("_", "_", "call _", "Tel. _", "phone: _"),
        (
            "+{d1-2} ({d3}) {d3}-{d4}",
            "+{d2} {d2-3} {d3-4} {d4}",
            "+{d10-12}",
            "({d3}) {d3}-{d4}",
            "{d3}-{d3}-{d4}",
            "{d3}.{d3}.{d4}",
            "0{d2-3} {d3-4} {d4}",
            "0{d1} {d2} {d2} {d2} {d2}",
        ),
    ),
    (
        "name",
        (
            "{Mr|Mrs|Ms|Dr|Prof}. _",
            "{Herr|Frau|Monsieur|Madame|Señor|Señora|Dear} _",
            "my name is _",
            "Name: _",
        ),
        ("{W} {W}", "{W} {W}", "{W}", "{W} {W}-{W}"),
    ),
    (
        "address",
        ("_", "lives at _", "Address: _"),
        (
            "{d1-4} {W} {Street|Road|Avenue|Lane|Drive}",
            "{d1-4} {W} {W} {Street|Avenue}",
            "{d1-3} rue {W}",
        ),
    ),
    (
        "birth_date",
        ("born _", "born on _", "date of birth: _", "DOB _", "geboren am _"),
        _DATES,
    ),
    (
        "identifier",
        ("_", "{SSN|IBAN|account}: _"),
        (
            "{d3}-{d2}-{d4}",
            "{DE|FR|ES|GB}{d20-22}",
            "{DE|FR|ES|GB}{d2} {d4} {d4} {d4} {d4} {d2-4}",
        ),
    ),
    (
        "secret",
        (
            "{password|passwd|token|secret|key}{=|: | = }_",
            '{password|token|secret|key}{=|: | = }"_"',
            "Bearer _",
        ),
        ("{x16-48}", "{a10-40}{d1}", "{U20-40}"),
    ),
    ("secret", ("_",), ("{AKIA|ASIA}{U15}{d1}",)),
)

# Text that resembles an entity or its context but is not PII.
_HARD_NEGATIVE_TEMPLATES = (
    *_DATES,
    "{d1-6}",
    "{d1-3} {w}",
    "{d1-2}:{d2}{|:00}",
    "{version |Version |v|}{d1}.{d1-2}{|.0|.12}",
    "{$|}{d1-3},{d3}.{d2}",
    "{d4}-{d4}",
    "{d1-2}, {d1-3}, {d1-3} and {d2}",
    "{order|invoice|item} {#|}{d6-11}",
    "ISBN 978-{d1}-{d3}-{d5}-{d1}",
    "{commit|checksum} {x7-40}",
    "{w}{=|: | = }{w}",
    '{w} = "{w}"',
    "{U2-3} {U2}-{U2} {d1}.{d1}",
    f"{{https://|www.|at |}}{{w}}.{_DOMAIN}",
    "the {password|token|secret|key|name|address|phone|card|email|dot|street|road} {is|of|was} {w}",
    "{call|born|dear|at} {w}",
    f"{{to|from}} {{w}} {{at|of|in}} {{w}} {{and|the|con}} {_DOMAIN}",
)
# Capitalised words with no honorific far outnumber names in prose, so they are sampled as often as all other negatives.
_CAPITALIZED_TEMPLATES = (
    *(" ".join(["{W}"] * count) for count in (1, 2, 3, 6)),
    "{w}. {W}{ |-|. }{W}",
    "{L1}{l1-3}. {W}",
    "{w}. {L1}{l1-3}. {W}",
    "{L1}{l1-3}. {W} {W}",
    "{W}: {W} {W}",
    "{w} is {W} {W}",
)


def generate_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate `count` short texts with labelled spans, dropping passage words that might be real PII."""
    rng = random.Random(seed)
    contexts = [
        [word for word in passage.split(" ")[1:-1] if not re.search("[0-9@=]", word)]
        for passage in passages
    ]
    contexts = [words for words in contexts if words] or [
        [_random_word(rng) for _ in range(16)] for _ in range(count)
    ]
    examples = []
    for i in range(count):
        words = contexts[i % len(contexts)]
        insert_at = rng.randint(0, len(words))
        before = "".join(f"{word} " for word in words[:insert_at])
        after = rng.choice(["", "", "", ".", ",", "!"]) + "".join(
            f" {word}" for word in words[insert_at:]
        )
        if rng.random() < 0.45:
            examples.append(
                (
                    before
                    + _fill_template(
                        rng.choice(
                            rng.choice(
                                [_HARD_NEGATIVE_TEMPLATES, _CAPITALIZED_TEMPLATES]
                            )
                        ),
                        rng,
                    )
                    + after,
                    [],
                )
            )
            continue
        kind, phrases, formats = rng.choices(
            _ENTITY_TEMPLATES,
            [len(entry[1]) + len(entry[2]) for entry in _ENTITY_TEMPLATES],
        )[0]
        prefix, _, suffix = _fill_template(rng.choice(phrases), rng).partition("_")
        start = len(before + prefix)
        entity = _fill_template(rng.choice(formats), rng)
        examples.append(
            (
                before + prefix + entity + suffix + after,
                [(kind, start, start + len(entity))],
            )
        )
    return examples


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match[str]) -> str:
        field = match[1]
        if "|" in field:
            return rng.choice(field.split("|"))
        if field in ("w", "W"):
            return _random_word(rng) if field == "w" else _random_word(rng).capitalize()
        if field == "b":
            return str(rng.randrange(rng.choice([10, 256, 256])))
        min_len, _, max_len = field[1:].partition("-")
        return "".join(
            rng.choices(
                _ALPHABETS[field[0]],
                k=rng.randint(int(min_len), int(max_len or min_len)),
            )
        )

    return _PLACEHOLDER.sub(expand_placeholder, template)


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 10)))
