"""Synthetic texts with PII annotations, used to train the default model.

Input corpora are unlabelled. These examples teach the model which contexts identify a name or
number as PII, that its other mentions are then PII too, and that capitalisation, digits and
repetition alone are not evidence. All values are randomly generated; none comes from a real person.
"""

import random
from string import Formatter

from dialyield.llm.pii_patterns import is_card

Example = tuple[str, list[tuple[str, int, int]]]  # (text, [(kind, start, end), ...])

# Per PII kind: templates with an identifying cue, and templates for repeat mentions without one.
_PII_TEMPLATES = {
    "name": (
        (
            "Mr {last}",
            "Mr. {last}",
            "Mrs {last}",
            "Mrs. {last}",
            "Ms {last}",
            "Ms. {last}",
            "Dr {last}",
            "Dr. {last}",
            "Prof. {last}",
            "Mr {first} {last}",
            "Mrs. {first} {last}",
            "Dr. {first} {last}",
            "Dear {first}",
            "Dear {first} {last}",
            "my name is {first}",
            "my name is {first} {last}",
            "Name: {first} {last}",
            "signed by {first} {last}",
            "Herr {last}",
            "Frau {last}",
            "Monsieur {last}",
            "Madame {last}",
            "señor {last}",
            "señora {last}",
            "{first} {last} <{email}>",
            "{email}",
            "write to {email}",
        ),
        ("{first}", "{last}", "{last}", "{first} {last}"),
    ),
    "phone": (
        (
            "{international}",
            "{international}",
            "call {area}-{local}",
            "phone: {local}",
            "tel. {area} {local}",
            "({area}) {local}",
            "{area}-{local}",
        ),
        ("{local}", "{area}-{local}", "{digits}", "{line}"),
    ),
    "card": (
        (
            "{card}",
            "{spaced_card}",
            "card {card}",
            "card ending in {ending}",
            "card number {mistyped}",
        ),
        ("{ending}", "{ending}", "{mistyped}"),
    ),
}
_NON_PII_TEMPLATES = (
    "{first}",
    "{first}",
    "{last}",
    "{first} {last}",
    "{first} {last}",
    "{line}",
    "{ending}",
    "{area}",
    "{local}",
    "{digits}",
    "{mistyped}",
    "{small}",
    "{small}.{small}",
    "{small}.{small}.{small}",
    "{line}-{small}-{small}",
    "{area},{area}",
    "{last}{small}",
    "({line})",
    "{line}-{ending}",
    "{first}-{last}",
    "{first} {line} {last}",
)
_COMMON_WORDS = (
    "the of and to in is by a for with from on at my number de la der die".split()
)


def generate_examples(count: int = 800, seed: int = 1) -> list[Example]:
    """Generate ``count`` short annotated texts, deterministically for a given ``seed``."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: random.Random) -> Example:
    phrases = []
    for kind in rng.sample(list(_PII_TEMPLATES), 2, counts=(6, 2, 1))[
        : rng.randint(1, 2)
    ]:
        cue_templates, repeat_templates = _PII_TEMPLATES[kind]
        cue_template, values = rng.choice(cue_templates), _random_template_values(rng)
        if kind == "name" and "email" not in cue_template:
            repeat_templates = [
                template for template in repeat_templates if template in cue_template
            ]
        phrases += [
            (template, values, kind)
            for template in [
                cue_template,
                *rng.choices(repeat_templates, k=_random_repeat_count(rng)),
            ]
        ]
    for _ in range(rng.randint(2, 3)):
        template, values = rng.choice(_NON_PII_TEMPLATES), _random_template_values(rng)
        if rng.random() < 0.12:
            values = {name: value.upper() for name, value in values.items()}
        variants = [
            template,
            *rng.choices([template, *template.split()], k=_random_repeat_count(rng)),
        ]
        for variant in variants:
            phrases.insert(rng.randint(0, len(phrases)), (variant, values, None))
    # An entity is usually, but not always, introduced before its repeat mentions.
    if rng.random() < 0.4:
        rng.shuffle(phrases)

    text, spans = "", []
    for template, values, kind in phrases:
        for _ in range(rng.choice((0, 1, 2, 2, 3, 3))):
            text += (
                rng.choice(_COMMON_WORDS) if rng.random() < 0.4 else _random_word(rng)
            ) + _random_separator(rng)
        for literal, field, _, _ in Formatter().parse(template):
            text += literal
            if field and kind:
                spans.append(
                    (
                        "email" if field == "email" else kind,
                        len(text),
                        len(text + values[field]),
                    )
                )
            text += values.get(field, "")
        text += _random_separator(rng)
    return text, spans


def _random_repeat_count(rng: random.Random) -> int:
    return rng.choice((0, 0, 1, 1, 2, 3, 7))


def _random_separator(rng: random.Random) -> str:
    return rng.choices((" ", ". ", ", ", ".\n", ": ", "! "), (12, 4, 2, 2, 1, 1))[0]


def _random_word(rng: random.Random) -> str:
    n_syllables = rng.randint(2, 4)
    return "".join(
        rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(n_syllables)
    )


def _random_template_values(rng: random.Random) -> dict[str, str]:
    def random_digits(count: int) -> str:
        return "".join(rng.choices("0123456789", k=count))

    first = _random_word(rng)
    last = _random_word(rng)
    area = random_digits(3)
    exchange = random_digits(3)
    line = random_digits(4)
    card_body = random_digits(15)
    valid_card, invalid_card = sorted(
        (str(first_digit) + card_body for first_digit in range(10)),
        key=lambda n: not is_card(n.encode()),
    )[:2]
    return {
        "first": first.title(),
        "last": last.title(),
        "email": f"{first}.{last}@{_random_word(rng)}.example",
        "area": area,
        "local": f"{exchange}-{line}",
        "line": line,
        "digits": area + exchange + line,
        "international": f"+1 ({area}) {exchange}-{line}",
        "small": str(rng.randrange(20)),
        "card": valid_card,
        "spaced_card": " ".join(valid_card[i : i + 4] for i in range(0, 16, 4)),
        "ending": valid_card[-4:],
        "mistyped": invalid_card,
    }
