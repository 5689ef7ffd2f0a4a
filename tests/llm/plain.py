"""Reference implementations of the corpus operators, for small inputs. Texts are keyed by ID."""

import math
import re
from collections import Counter, defaultdict

from xxhash import xxh64_intdigest

END_SYMBOL = 0xFF


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return (text or "").encode().lower()


def unigram_scores(texts, train_ids):
    tokens = {
        doc_id: [*words(lowered(text).decode()), None] for doc_id, text in texts.items()
    }
    counts = Counter(token for doc_id in train_ids for token in tokens[doc_id])
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return {
        doc_id: {
            "n_tokens": len(doc_tokens),
            "n_known": sum(token in counts for token in doc_tokens),
            "train_tokens": counts.total(),
            "score": sum(
                math.log10((counts[token] + 0.5) / smoothed_total)
                for token in doc_tokens
            ),
        }
        for doc_id, doc_tokens in tokens.items()
    }


class PartialMatcher:
    """PPMD language model, trained symbol by symbol with update exclusion."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.steps(text):
                for backoff in range(order + 1):
                    self.followers[context[backoff:]][symbol] += 1
                    if self.followers[context[backoff:]][symbol] > 1:
                        break

    def steps(self, text):
        padded = bytes([END_SYMBOL] * self.order) + lowered(text) + bytes([END_SYMBOL])
        return [
            (padded[i - self.order : i], padded[i])
            for i in range(self.order, len(padded))
        ]

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            if not (counts := self.followers.get(context[backoff:])):
                continue
            weights = {
                sym: 2 * count - 1
                for sym, count in counts.items()
                if sym not in excluded
            }
            total = sum(weights.values()) + len(counts)
            if symbol in weights:
                return escape_prob * weights[symbol] / total
            escape_prob *= len(counts) / total
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        return sum(math.log10(self.probability(*step)) for step in self.steps(text))


def compute_text_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(windows)
    repeated = {
        i + n
        for i, window in enumerate(windows)
        if counts[window] > 1
        for n in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens),
    }


def remove_repeated_spans(sequences, length, within_document):
    """Return the retained tokens and the removed spans for each sequence."""
    seen, results = set(), {}
    for doc_id, tokens in sorted(sequences.items()):
        spans, seen_in_doc = [], set()
        for i in range(len(tokens) - length + 1):
            window = tokens[i : i + length]
            if window in seen or within_document and window in seen_in_doc:
                if spans and spans[-1]["end"] >= i:
                    spans[-1]["end"] = i + length
                else:
                    spans.append({"start": i, "end": i + length})
            seen_in_doc.add(window)
        seen |= seen_in_doc
        removed = {i for span in spans for i in range(span["start"], span["end"])}
        results[doc_id] = [
            token for i, token in enumerate(tokens) if i not in removed
        ], spans
    return results


def edit_distance(pattern, text, anywhere=False):
    """Return the Levenshtein distance to `text`, or to its closest substring if `anywhere`."""
    costs = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for row, pattern_char in enumerate(pattern, 1):
        next_costs = [row]
        for column, char in enumerate(text):
            substitution_cost = costs[column] + (char != pattern_char)
            next_costs.append(
                min(substitution_cost, costs[column + 1] + 1, next_costs[-1] + 1)
            )
        costs = next_costs
    return min(costs) if anywhere else costs[-1]


def is_within_edit_distance(a, b, max_edits):
    if a == b or not max_edits or abs(len(a) - len(b)) > max_edits:
        return a == b
    pos = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return any(
        is_within_edit_distance(a[pos + i :], b[pos + j :], max_edits - 1)
        for i, j in ((1, 1), (0, 1), (1, 0))
    )


def remove_near_duplicate_lines(texts, max_edits):
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        retained_lines = []
        for line in (text or "").split("\n"):
            if not words(line) or not any(
                is_within_edit_distance(line, other, max_edits) for other in seen
            ):
                retained_lines.append(line)
            if words(line):
                seen.add(line)
        results[doc_id] = None if text is None else "\n".join(retained_lines)
    return results


def source_targets(sizes, weights=(5, 2, 1), max_epochs=3):
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights = {
        name: weights[rank % len(weights)] for rank, name in enumerate(names)
    }
    remaining, targets = sum(sizes.values()), {}
    while uncapped_weights:
        shares = {
            n: remaining * w / sum(uncapped_weights.values())
            for n, w in uncapped_weights.items()
        }
        if not (
            capped := [
                name for name in shares if shares[name] > max_epochs * sizes[name]
            ]
        ):
            return targets | shares
        for name in capped:
            targets[name] = max_epochs * sizes[name]
            remaining -= targets[name]
            del uncapped_weights[name]
    return targets


def simhash(text, shingle_size=4):
    tokens = words(lowered(text).decode())
    starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    hashes = [
        xxh64_intdigest(" ".join(tokens[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_classes(fingerprints, max_distance):
    components = {}
    for root in sorted(fingerprints):
        queue = [] if root in components else [root]
        components.setdefault(root, root)
        for doc_id in queue:
            for other in fingerprints.keys() - components.keys():
                if (
                    fingerprints[doc_id] ^ fingerprints[other]
                ).bit_count() <= max_distance:
                    components[other] = root
                    queue.append(other)
    return components
