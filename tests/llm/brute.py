"""Plain one-text-at-a-time versions of the corpus operators, to compare results with."""

import re
from collections import Counter, defaultdict

UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER_TO_LOWER))


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER_TO_LOWER))


def near_duplicates(texts, n, percent):
    """(number of n-grams, smallest linked id) by id."""
    ids, sets = list(texts), []
    for text in texts.values():
        words = spaced_words(text)
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    parent = list(range(len(ids)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = defaultdict(list)
    for i, own in enumerate(sets):
        for j, common in Counter(j for gram in own for j in holders[gram]).items():
            if 100 * common >= percent * (len(own) + len(sets[j]) - common):
                parent[root(i)] = root(j)
        for gram in own:
            holders[gram].append(i)
    smallest = {}
    for i, name in enumerate(ids):
        smallest[root(i)] = min(name, smallest.get(root(i), name))
    return {name: (len(sets[i]), smallest[root(i)]) for i, name in enumerate(ids)}


def contamination(texts, items, n):
    """(words, hit words, items) by id."""
    windows = defaultdict(set)
    for item, text in items.items():
        words = plain_words(text)
        for i in range(max(1, len(words) - n + 1) if words else 0):
            windows[tuple(words[i : i + n])].add(str(item))
    lengths = {len(w) for w in windows}
    out = {}
    for name, text in texts.items():
        words, hit, found = plain_words(text), set(), set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                held = windows.get(tuple(words[i : i + length]))
                if held:
                    hit.update(range(i, i + length))
                    found |= held
        out[name] = (len(words), len(hit), sorted(found))
    return out


def phrase_places(text, phrases):
    words = plain_words(text)
    places = []
    for phrase in phrases:
        wanted = phrase.split()
        places += [(i, phrase) for i in range(len(words)) if words[i : i + len(wanted)] == wanted]
    return len(words), places


def without_common_lines(texts, least):
    """(lines, dropped lines, text that is left) of every text."""
    keys = [[line.strip(" \t\n\x0b\x0c\r").translate(UPPER_TO_LOWER) for line in (t or "").split("\n")] for t in texts]
    held = Counter(key for own in keys for key in set(own))
    out = []
    for text, own in zip(texts, keys):
        kept = [line for line, key in zip((text or "").split("\n"), own) if not key or held[key] < least]
        out.append((len(own), len(own) - len(kept), "\n".join(kept)))
    return out


def collocations(rows, least, covered_percent=50, top=2000):
    """(lang, rank, phrase, a, l, r, n, score) from rows of (lang, text)."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER_TO_LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {
            q for p, a in phrases.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= covered_percent * f[q]
        }
        scored = []
        for p, a in phrases.items():
            if p not in covered:
                cuts = [(1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return out


def hard_negatives(rows, anchors, positives=5, negatives=10):
    """(anchor, positive, rank, negative, their scores) from rows of (id, label, vector)."""
    rows = [r for r in rows if None not in r]
    out = set()
    for anchor, label, vector in sorted(r for r in rows if r[0] in anchors):
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for best, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [(s, i) for s, i, other in scored if other != label and 30 * -best <= 100 * -s <= 90 * -best]
            out |= {(anchor, positive, rank, i, -best, -s) for rank, (s, i) in enumerate(near[:negatives], 1)}
    return out
