"""Data augmentation for the PII tagger: insert synthetic values into real text.

Labelled spans cover only the formats that their labeller recognised. These templates add other
formats and hard negatives, so the tagger generalises beyond the patterns without tagging every
number.
"""

import random
import re
import string

from tickloom.llm.spans import Span

# In a template, D is a digit, N a number up to 255, H a hexadecimal digit, W a lower-case word,
# C a capitalised one, K a letter or digit, P a punctuation mark and U a non-ASCII character.
PII_TEMPLATES = {
    "email": (
        "W@W.com",
        "W.W@W.W.org",
        "C_WDD@WD.net",
        "W [at] W [dot] com",
        "W.W (at) W (dot) org",
        "W[at]W.net",
        "W(at)W.de",
        "W.W @ W.com",
    ),
    "ip": (
        "N.N.N.N",
        "N.N.N.N",
        "N[.]N[.]N[.]N",
        "HHHH:HHHH:HHH:HHHH:HH:HHHH:HHHH:HHHH",
        "2001:HHH::HHHH:HHHH",
    ),
    "card": (
        "DDDDDDDDDDDDDDDD",
        "DDDD DDDD DDDD DDDD",
        "DDDD-DDDD-DDDD-DDDD",
        "DDDD.DDDD.DDDD.DDDD",
        "DDDD DDDDDD DDDDD",
    ),
    "phone": (
        "+D (DDD) DDD-DDDD",
        "+DD DD DDDD DDDD",
        "+DDDDDDDDDDD",
        "(DDD) DDD-DDDD",
        "DDD-DDD-DDDD",
        "DDD.DDD.DDDD",
        "0DDD DDD DDDD",
        "0D DD DD DD DD",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    *(
        "N",
        "N, N, N",
        "19DD",
        "20DD-20DD",
        "DDDDD",
        "DDDDDDD",
        "(20DD)",
        "[N]",
        "N-N",
        "N N",
    ),
    *(
        "20DD-0D-DD",
        "DD/0D/20DD",
        "DD.0D.19DD",
        "DD:DD",
        "DD:DD:DD",
        "C N, 20DD",
        "N C 19DD",
    ),
    *(
        "D.D",
        "C D.D.",
        "vD.DD.D",
        "D.DDDD",
        "$N.DD",
        "D,DDD,DDD",
        "N%",
        "+N",
        "N + N = N",
    ),
    *("H" * 18, "H" * 32, 'W = "' + "H" * 40 + '"', "W=" + "H" * 18),
    *("K" * 20, "HHHHHHHH-HHHH-HHHH"),
    *(
        "@W",
        "W.com",
        "www.W.org",
        "https://W.W.com/W/DDDD",
        "W_W.txt",
        "W at W",
        "(W)",
        "[W]",
    ),
    *("WPPP WPPP", "P", "PP", "W: W", "W | W | W", "W!! W!!", "W### W$$$", "W-W"),
    *("U" * 24, "UU UUU"),
)

_DELIMITER_PAIRS = [("", " ")] * 8 + [("", ". "), ("", ", "), ("", "\n"), ("<", "> ")]
_PLACEHOLDER_GENERATORS = {
    "D": lambda rng: rng.choice(string.digits),
    "N": lambda rng: str(rng.randrange(256 if rng.random() < 0.7 else 20)),
    "H": lambda rng: rng.choice("0123456789abcdef"),
    "W": lambda rng: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 11))),
    "C": lambda rng: "".join(
        rng.choices(string.ascii_lowercase, k=rng.randint(3, 8))
    ).title(),
    "K": lambda rng: rng.choice(string.ascii_letters + string.digits),
    "P": lambda rng: rng.choice(string.punctuation),
    "U": lambda rng: rng.choice("éж語"),
}
_PLACEHOLDER = re.compile(f"[{''.join(_PLACEHOLDER_GENERATORS)}]")


def made_up(template: str, rng: random.Random) -> str:
    """Generate a random synthetic value from a template."""
    return _PLACEHOLDER.sub(
        lambda match: _PLACEHOLDER_GENERATORS[match[0]](rng), template
    )


def augment_example(
    text: str, spans: list[Span], rng: random.Random
) -> tuple[str, list[Span]]:
    """Insert synthetic PII or a hard negative before a word, and return the new text and spans."""
    word_starts = [
        i for i in range(len(text) * 2 // 3) if not i or text[i - 1] in " \n"
    ]
    offset = rng.choice(
        [i for i in word_starts if not any(s.start < i < s.end for s in spans)] or [0]
    )
    kind = rng.choice(list(PII_TEMPLATES)) if rng.random() < 0.4 else None
    value = made_up(rng.choice(PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES)), rng)
    if rng.random() < 0.1:
        value = value.upper()
    prefix, suffix = rng.choice(_DELIMITER_PAIRS)
    inserted = prefix + value + suffix
    start = offset + len(prefix)
    updated_spans = [
        span if span.start < offset else span.moved(len(inserted)) for span in spans
    ]
    if kind:
        updated_spans.append(Span(kind, start, start + len(value)))
    return text[:offset] + inserted + text[offset:], updated_spans
