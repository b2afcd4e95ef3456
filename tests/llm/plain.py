"""Plain one-text versions of the corpus scans, written for clarity and used as expected results."""

import hashlib
import os
import re
import zlib

import xxhash
from tokenizers import Tokenizer

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def license_places(text):
    words = WORD.findall(lower(text))
    found = []
    for phrase, label in PHRASES.items():
        wanted = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(wanted)] == wanted]
    return len(words), sorted(found)


def luhn(digits):
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def only_digits(text):
    return re.sub("[^0-9]", "", text)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(only_digits(m[0])) <= 19 and luhn(only_digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(only_digits(m[0])) <= 15),
}
SECRETS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[1]) >= 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


def spans(text, kinds):
    """(kind, start, end), by kind, then start."""
    return [
        (kind, m.start(), m.end())
        for kind, (pattern, valid) in kinds.items()
        for m in re.finditer(pattern, text or "")
        if valid(m)
    ]


def fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lower(text)) if w]
    if not words:
        return 0
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def contamination(text, items):
    """Word count, hit words and ids of the items (id, text) that occur."""
    words = WORD.findall(lower(text))
    hit, found = set(), set()
    for item, content in items:
        own = WORD.findall(lower(content))
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def token_ids(text):
    global _tokenizer
    if "_tokenizer" not in globals():
        _tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return _tokenizer.encode(text or "", add_special_tokens=False).ids


def ids_checksum(ids):
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
