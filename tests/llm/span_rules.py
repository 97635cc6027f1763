"""Plain Python versions of the span patterns, for comparison."""

from __future__ import annotations

import hashlib
import re


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def digits(s):
    return re.sub("[^0-9]", "", s)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m[0])) <= 15),
}
SECRETS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


def spans(text, rules):
    """(counts, spans as text, digest)."""
    found = [(m.start(), i, m.end(), kind) for i, (kind, (pattern, ok)) in enumerate(rules.items())
             for m in re.finditer(pattern, text or "", re.ASCII) if ok(m)]
    written = ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))
    return [sum(f[3] == k for f in found) for k in rules], written, hashlib.sha256(written.encode()).hexdigest()
