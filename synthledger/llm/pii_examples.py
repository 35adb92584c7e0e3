"""Generate synthetic training data so the PII model can be trained without annotated text.

Synthetic entities and hard negatives (non-PII lookalikes) are inserted between words of the corpus.
No value is real: all are randomly generated from the templates below.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from synthledger.llm.pii_patterns import Span, iban_remainder, is_card

# In a template, {d4} expands to four random characters from alphabet d, and {l3-9} to 3-9 from l.
ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "h": "0123456789abcdef",
    "k": string.ascii_uppercase + "234567",
    "w": string.ascii_letters + string.digits,
    "s": "!#$%&*@_-",
    "o": [str(octet) for octet in range(256)],
}

# Maps each entity kind to its value templates and the context cues that may precede a value.
ENTITY_TEMPLATES = {
    "email": (
        (
            "{l3-9}@{l4-9}.com",
            "{l3-9}.{d2}@{l4}{d1}.{l4-9}.{l2-3}",
            "{l3-9}_{l3-9}@{l4-9}.org",
            "{l2-5}é{l1-4}@{l4-9}.fr",
            "{l3-9} [at] {l4-9} [dot] {l2-3}",
            "{l3-9}.{l3-9} (at) {l4-9}.{l2-3}",
            "{l3-9}[at]{l4-9}.{l2-3}",
            "{l3-9}(at){l3-6}-{l3-6}.{l2-3}",
            "{l3-9} @ {l4-9}.{l2-3}",
        ),
        ("email: ", "contact ", "write to "),
    ),
    "ip": (
        (
            "{o1}.{o1}.{o1}.{o1}",
            "2001:{h4}:{h2-4}:{h4}:{h4}:{h1-4}:{h4}:{h4}",
            "2{h3}:{h3-4}:{h1-4}::{h1-4}:{h1-4}",
            "fe80::{h4}:{h4}",
        ),
        ("ip ", "host: ", "from "),
    ),
    "card": (
        (
            "4{d15}",
            "5{d15}",
            "4{d3} {d4} {d4} {d4}",
            "5{d3}-{d4}-{d4}-{d4}",
            "37{d2} {d6} {d5}",
        ),
        ("card ", "visa: "),
    ),
    "phone": (
        (
            "+1 ({n1}{d2}) {d3}-{d4}",
            "+{n2} {d2-3} {d3-4} {d4}",
            "+{n2}{d8-10}",
            "({n1}{d2}) {d3}-{d4}",
            "{n1}{d2}-{d3}-{d4}",
            "{n1}{d2}.{d3}.{d4}",
            "0{n1} {d2} {d2} {d2} {d2}",
            "0{d2} {d4} {d4}",
            "0{d3} {d3} {d4}",
            "0{d2-4} {d6-8}",
        ),
        ("phone: ", "tel ", "call ", "fax "),
    ),
    "ssn": (("{d3}-{d2}-{d4}",), ("ssn ", "SSN: ")),
    "iban": (
        (
            "DE00{d18}",
            "DE00 {d4} {d4} {d4} {d4} {d2}",
            "GB00 {u4} {d4} {d4} {d4} {d2}",
            "FR00{d23}",
            "{u2}00 {k4} {d4} {d4} {d1-4}",
        ),
        ("IBAN ", "account: "),
    ),
    "secret": (
        (
            "AKIA{k16}",
            "AKIA{u15}{k1}",
            "ghp_{w36}",
            "sk-{w32-48}",
            "xoxb-{d11}-{w24}",
            "eyJ{w17}.{w30}.{w43}",
        ),
        ("key ", "Bearer ", "token: "),
    ),
}

# Values that can only be identified as secrets by the name they are assigned to.
PASSWORD_TEMPLATES = (
    "{h16-40}",
    "{w8-24}",
    "{l3-7}{u3-7}{l3-7}{u0-7}",
    "{u1}{l3-7}{s1}{l2}{d2}",
    "{u1}{l3-7}{d1-4}{s0-1}",
    "{l4-8}{d1-4}",
)
PLAIN_WORD_TEMPLATE = "{l6-14}"
SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "secret",
    "token",
    "api_key",
    "access_token",
)
NAME_PREFIXES = ("", "", "", "{l2-7}_", "{l2-7}_", "{u2-5}_")
NON_SECRET_NAMES = (
    "width",
    "page",
    "name",
    "x",
    "id",
    "mode",
    "commit",
    "sha1",
    "checksum",
)
# (prefix, suffix) pairs for assignments in shell scripts, source code, YAML and JSON.
ASSIGNMENT_TEMPLATES = (
    ("{}=", ""),
    ("{} = ", ""),
    ('{} = "', '"'),
    ("{}='", "'"),
    ("{}: ", ""),
    ('{}: "', '"'),
    ('"{}": "', '"'),
)

# (prefix, suffix) pairs for passwords in prose and URLs. Not used with plain-word passwords.
MENTION_TEMPLATES = (
    ("my password is ", ""),
    ("the password is ", ""),
    ("with password ", ""),
    ("{l3-8}://{l3-8}:", "@{l4-9}.{l2-3}/{l0-6}"),
    ("{l3-8}://{l3-8}:", "@{l2-5}.{l4-9}.{l2-3}/{l2-6}"),
    ("{l3-8}://{l3-8}:", "@{l2-5}.{l4-9}.{l2-3}:{d4}"),
    ("{l3-8}://{l3-8}:", "@{l2-9}:{d4}"),
)

# Dates, times, versions, amounts, references and other text that contains no PII.
HARD_NEGATIVE_TEMPLATES = (
    "{d1-4}",
    "{d5-19}",
    "{d1-2}.{d1-2}",
    "v{d1}.{d1-2}.{d1-2}",
    "{n3}.{d3}.{d1-3}.{n4}",
    "20{d2}-{d2}-{d2}",
    "{d2}/{d2}/19{d2}",
    "{d2}.{d2}.20{d2}",
    "{d2}:{d2}:{d2}",
    "19{d2}-20{d2}",
    "${d1-3},{d3}.{d2}",
    "{d1-3} {d3} {d3}",
    "{d4} {d4} {d4} {d4}",
    "{d1-2} {d1-2} {d1-2} {d1-2} {d1-2} {d1-2}",
    "{d1-2}%",
    "({d4})",
    "[{d1-2}]",
    "{u1-4}-{d1-5}",
    "{u2} {u2}-{u2} {d1}.{d1}",
    "{l3-12}{d1-4}",
    "{d1-3}{l2}",
    "978-{d1}-{d3}-{d5}-{d1}",
    "{h8}-{h4}-{h4}-{h4}-{h12}",
    "{l3-8}.{l3}/{l3-8}/{d1-5}",
    "{l3-8}_{d4}.{l3}",
    "@{l4-9}",
    "{d1-2} @ {d1-2}.{d2}",
    "{l3-8}://{l4-9}.{l2-3}:{d2-4}/{l0-6}",
    "{l3-6}{u1}{l3-6}{u1}{l2-6}",
    "{u1}{l2-8}: {l3-9} {l3-9}",
    "token = {l4-12}",
    "secret = {l3-6}_{l3-8}()",
    "password = {l3-6}.{l3-8}({l0-6})",
    "the secret: {l4-10}",
    "a token: {l4-10}",
    "the password is {l4-10}",
    "with password {l4-10}",
    "your password:\n",
)

_PLACEHOLDER = re.compile(r"\{([a-z])([0-9]+)(?:-([0-9]+))?\}")


def generate_synthetic_examples(
    context_words: Sequence[str], num_examples: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield `num_examples` short texts and their entity spans, surrounded by `context_words`."""
    rng = Random(seed)
    for _ in range(num_examples):
        kind, prefix, value, suffix = _sample_case(rng)
        position = rng.randrange(len(context_words) + 1)
        words_before = context_words[max(position - rng.randrange(4), 0) : position]
        separators = rng.choices((" ", "\n"), (5, 1), k=2)
        left = " ".join(words_before) + separators[0] * bool(words_before) + prefix
        right = separators[1] + " ".join(
            context_words[position : position + rng.randrange(4)]
        )
        text = left + value + suffix + rng.choice(("", "", ".", ",")) + right
        yield text, [Span(kind, len(left), len(left) + len(value))] if kind else []


def _sample_case(rng: Random) -> tuple[str | None, str, str, str]:
    """Sample a (kind, prefix, value, suffix) tuple, where kind is None for a negative example."""
    sample = rng.random()
    if sample < 0.4:
        value = _render_random_template(rng, rng.choice(HARD_NEGATIVE_TEMPLATES))
        return _sample_case(rng) if is_card(value) else (None, "", value, "")
    if sample < 0.64:
        is_secret = sample < 0.54
        name = rng.choice(SECRET_NAMES if is_secret else NON_SECRET_NAMES)
        prefix, suffix = rng.choice(ASSIGNMENT_TEMPLATES)
        value = _render_random_template(
            rng,
            rng.choice((*PASSWORD_TEMPLATES, PLAIN_WORD_TEMPLATE, PLAIN_WORD_TEMPLATE)),
        )
        is_variable = prefix == "{} = " and value.isalpha() and value.islower()
        prefix = prefix.format(rng.choice(NAME_PREFIXES) + name)
        return (
            "secret" if is_secret and not is_variable else None,
            prefix,
            value,
            suffix,
        )
    if sample < 0.69:
        prefix, suffix = (
            _render_random_template(rng, template)
            for template in rng.choice(MENTION_TEMPLATES)
        )
        return (
            "secret",
            prefix,
            _render_random_template(rng, rng.choice(PASSWORD_TEMPLATES)),
            suffix,
        )
    kind = rng.choices(
        list(ENTITY_TEMPLATES),
        [len(kind_templates) + 2 for kind_templates, _ in ENTITY_TEMPLATES.values()],
    )[0]
    templates, cues = ENTITY_TEMPLATES[kind]
    value = _with_check_digits(
        kind, _render_random_template(rng, rng.choice(templates))
    )
    return kind, rng.choice(cues) if rng.random() < 0.3 else "", value, ""


def _render_random_template(rng: Random, template: str) -> str:
    def expand_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(ALPHABETS[match[1]], k=length))

    return _PLACEHOLDER.sub(expand_placeholder, template)


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        return next(filter(is_card, (value[:-1] + digit for digit in string.digits)))
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return value
