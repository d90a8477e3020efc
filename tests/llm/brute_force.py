"""Unoptimized plain-Python reference implementations of the corpus operators."""

import base64
import hashlib
import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from pathlib import Path

import tiktoken

from coinshoal.llm.byte_bpe import SPLIT_PATTERN


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def windows(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


@cache
def rank_encoder(path: str) -> tiktoken.Encoding:
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def rule_statistics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 3))
    repeated = {
        start + offset
        for start, gram in enumerate(windows(tokens, 3))
        if counts[gram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 2 * len(repeated) > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def near_duplicate_groups(docs: list[tuple], percent: int) -> list[tuple]:
    shingles, postings = {}, defaultdict(list)
    for doc_id, text in docs:
        tokens = lower_words(text)
        shingles[doc_id] = (
            set(windows(tokens, min(5, len(tokens)))) if tokens else set()
        )
        for shingle in shingles[doc_id]:
            postings[shingle].append(doc_id)
    parent = {doc_id: doc_id for doc_id in shingles}

    def find_root(doc_id: int) -> int:
        return doc_id if parent[doc_id] == doc_id else find_root(parent[doc_id])

    for (left, right), overlap in Counter(
        pair for ids in postings.values() for pair in combinations(ids, 2)
    ).items():
        if 100 * overlap >= percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted((find_root(left), find_root(right)))
            parent[high] = low
    return [
        (doc_id, len(shingles[doc_id]), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id in shingles
    ]


def language_model_scores(docs: list[tuple], order: int, prior: float) -> list[tuple]:
    """Score (doc_id, text, is_train) rows token by token using recursively smoothed n-gram probabilities."""
    sequences = [[None, *lower_words(text), None] for _, text, _ in docs]
    counts = Counter(
        tuple(tokens[start:end])
        for tokens, (_, _, is_train) in zip(sequences, docs)
        if is_train
        for end in range(2, len(tokens) + 1)
        for start in range(max(end - order, 0), end)
    )
    unigram_counts = [count for gram, count in counts.items() if len(gram) == 1]
    n_train = sum(unigram_counts)

    def probability(gram: tuple) -> float:
        if len(gram) == 1:
            return (counts[gram] + 1) / (n_train + len(unigram_counts) + 1)
        return (counts[gram] + prior * probability(gram[1:])) / (
            counts[gram[:-1]] + prior
        )

    results = []
    for tokens, (doc_id, _, is_train) in zip(sequences, docs):
        grams = [
            tuple(tokens[max(end - order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]
        baseline, score = (
            sum(math.log10(probability(gram[-length:])) for gram in grams)
            for length in (1, order)
        )
        results.append(
            (
                doc_id,
                bool(is_train),
                len(grams),
                sum(counts[gram[-1:]] > 0 for gram in grams),
                baseline,
                score,
                n_train,
            )
        )
    return results


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for left_item in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def deduplicated_lines(
    docs: list[tuple], max_edits: int, min_words: int
) -> list[tuple]:
    results, seen_lines = [], {}
    for doc_id, text in sorted(docs):
        statuses = []
        for line in text.split("\n"):
            tokens = words(line)
            candidates = (
                other
                for other in seen_lines.values()
                if min(len(other), len(tokens)) >= min_words
                and abs(len(other) - len(tokens)) <= max_edits
            )
            if tokens and line in seen_lines:
                statuses.append("exact")
            else:
                statuses.append(
                    "near"
                    if any(
                        edit_distance(tokens, other) <= max_edits
                        for other in candidates
                    )
                    else "kept"
                )
            seen_lines[line] = tokens
        deduped_text = "\n".join(
            line for line, status in zip(text.split("\n"), statuses) if status == "kept"
        )
        results.append(
            (
                doc_id,
                deduped_text,
                len(statuses),
                statuses.count("exact"),
                statuses.count("near"),
            )
        )
    return results


def find_contamination_matches(
    docs: list[tuple], items: list[tuple], percent: int
) -> list[tuple]:
    """Compare all windows with all items and return (doc_id, item_id, similarity, best window offset) per match."""
    item_words = {
        item_id: re.findall(r"[^\W_]+", text.upper()) for item_id, text in items
    }
    bags = {
        item_id: Counter(windows(tokens, min(5, len(tokens))))
        for item_id, tokens in item_words.items()
        if tokens
    }
    item_frequency = Counter(shingle for bag in bags.values() for shingle in bag)

    def sum_weights(bag: Counter) -> int:
        return sum(
            count * max(8 - int(math.log2(item_frequency[shingle] or 1)), 1)
            for shingle, count in bag.items()
        )

    results = []
    for doc_id, text in docs:
        for item_id, bag in bags.items():
            shingles = windows(
                re.findall(r"[^\W_]+", text.upper()), min(5, len(item_words[item_id]))
            )
            candidates = map(
                Counter, windows(shingles, min(bag.total(), len(shingles)))
            )
            scores = [
                (sum_weights(window & bag), sum_weights(window | bag))
                for window in candidates
            ]
            if matches := [
                (-overlap / union, i)
                for i, (overlap, union) in enumerate(scores)
                if 100 * overlap >= percent * union
            ]:
                results.append((doc_id, item_id, -min(matches)[0], min(matches)[1]))
    return results
