"""Synthetic training examples: credentials in publicly known formats, plus hard negatives.

A corpus provides only the few kinds of secrets that the base patterns already label. These
examples train the network on other kinds. All are randomly generated; none is a real credential.
"""

import string
from collections.abc import Iterator
from random import Random

from starmart.llm.character_network import Candidate

ALPHANUMERIC = string.ascii_letters + string.digits
HEX = "0123456789abcdef"

# (prefix, alphabet, min length, max length), where the last three describe the random suffix.
CREDENTIAL_FORMATS = [
    ("ghp_", ALPHANUMERIC, 36, 36),
    ("glpat-", ALPHANUMERIC + "_-", 20, 20),
    ("sk_live_", ALPHANUMERIC, 24, 32),
    ("sk-", ALPHANUMERIC, 32, 48),
    ("xoxb-", ALPHANUMERIC + "-", 30, 50),
    ("AIza", ALPHANUMERIC + "_-", 35, 35),
    ("ASIA", string.ascii_uppercase + "234567", 16, 16),
    ("eyJ", ALPHANUMERIC + "_-.", 40, 100),
    ("", ALPHANUMERIC + "+/", 24, 64),
    ("", ALPHANUMERIC, 20, 40),
    ("", HEX, 32, 64),
    ("", HEX.upper(), 32, 64),
]
# A value following one of these is a secret, even if it is short or made of words.
SECRET_CONTEXTS = [
    "Authorization: Bearer ",
    "my password is ",
    "the passphrase is ",
    "--password ",
    "pwd=",
    "DB_PASS=",
    "private_key: ",
    'access_key = "',
    '"credential": "',
]
NEUTRAL_CONTEXTS = [
    "",
    "\n",
    "id: ",
    "version ",
    'name = "',
    "(",
    "https:",
    "@",
    "see ",
    "path=",
]
TRAILING_CONTEXTS = ["", " ", "\n", '" ', ". ", ", ", ") ", "!! ", "*** ", "@"]
# Placeholders: w = word, W = capitalised word, U = uppercase word, 9 = digit, f = hex digit.
PASSWORD_TEMPLATES = [
    "Ww9999",
    "w99w9",
    "WW999",
    "w_w_99",
    "W9w9W9",
    "ffffffffffffffff",
]
NON_SECRET_TEMPLATES = [
    "wwwww",
    "Wwwww",
    "UUUUU",
    "WWWWW",
    "wWWW9",
    "w_w_w_w",
    "U_U_U_9",
    "w-w-w-w-9999",
    "/w/w/w9/w.w",
    "//w.w.w/w/9999/w-w",
    "w9.ww.w",
    "ww.99",
    "UU.99",
    "U9.UU.U",
    "w-9.99.9",
    "9999-99-99",
    "999.999.99.9",
    "+9-999-999-9999",
    "9999999999999999",
    "ffffffff-ffff-ffff-ffff-ffffffffffff",
    "------------------------",
]


def generate_examples(count: int, seed: int = 0) -> Iterator[tuple[Candidate, bool]]:
    """Yield ``(candidate, is_secret)`` pairs, about half of which are secrets."""
    rng = Random(seed)
    for _ in range(count):
        draw = rng.random()
        if draw < 0.35:
            value = _generate_credential(rng)
            contexts = SECRET_CONTEXTS if draw < 0.1 else NEUTRAL_CONTEXTS
        elif draw < 0.5:
            value = _fill_template(rng, rng.choice(PASSWORD_TEMPLATES))
            contexts = SECRET_CONTEXTS
        else:
            templates = NON_SECRET_TEMPLATES if draw < 0.92 else PASSWORD_TEMPLATES
            value = _fill_template(rng, rng.choice(templates))
            contexts = NEUTRAL_CONTEXTS
        filler_text = _fill_template(
            rng, rng.choice(["", "W w, w w ", "w w. W w ", "U U U U "])
        )
        suffix = rng.choice(TRAILING_CONTEXTS)
        candidate = Candidate(
            filler_text + rng.choice(contexts), value, suffix and suffix + filler_text
        )
        yield candidate, draw < 0.5


def _generate_credential(rng: Random) -> str:
    prefix, alphabet, min_length, max_length = rng.choice(CREDENTIAL_FORMATS)
    return prefix + "".join(
        rng.choices(alphabet, k=rng.randint(min_length, max_length))
    )


def _fill_template(rng: Random, template: str) -> str:
    def generate_word() -> str:
        syllable_parts = (
            "bcdfghklmnpqrstvwz",
            "aeeiouy",
            ["", "", "l", "n", "r", "s", "t", "ch", "ng"],
        )
        return "".join(rng.choice(part) for part in syllable_parts * rng.randint(1, 3))

    generators = {
        "w": generate_word,
        "W": lambda: generate_word().title(),
        "U": lambda: generate_word().upper(),
        "9": lambda: rng.choice(string.digits),
        "f": lambda: rng.choice(HEX),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
