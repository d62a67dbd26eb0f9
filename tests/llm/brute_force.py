"""Brute-force reference implementations that compute the expected output of the operators."""

import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.corpus import ascii_lowercase, sha256, split_words


def windows(words: list[str], length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def chat_digests(turns: list[tuple]) -> list[tuple]:
    chats = defaultdict(list)
    for conv_id, turn, role, text in turns:
        chats[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    rows = []
    for conv_id, chat in chats.items():
        messages = [turn[2:] for turn in sorted(chat)]
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        rows.append(
            (
                conv_id,
                len(messages),
                sha256("".join(f"{r}\n{t}\n" for r, t in messages)),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    return rows


def url_verdict(url: str | None, rules: list[tuple]) -> tuple:
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lowercase(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (h + p, h, v)
        for h, p, v in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    rule, _, verdict = max(
        matching_rules,
        key=lambda r: (len(r[0]), len(r[1]), r[2]),
        default=(None, None, "allow"),
    )
    return host, path, rule, verdict


def mixture_targets(
    sizes: dict, weights: dict, budget_ratio: float = 1.5, max_epochs: int = 2
) -> dict:
    capped = {}
    while True:
        remaining_budget = budget_ratio * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: float(max_epochs * sizes[source])
            for source in targets
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def benchmark_hits(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lowercase(text))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for ngram in windows(words, min(10, len(words))):
                ngram_index[ngram].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    rows = []
    for doc_id, text in docs:
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for length in lengths:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram]
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(str(item) for item in matched_ids - {None}),
            )
        )
    return rows


def near_duplicate_groups(docs: list[tuple], length: int) -> list[tuple]:
    shingle_sets = []
    for doc_id, text in docs:
        words = split_words(ascii_lowercase(text))
        shingle_sets.append(
            (doc_id, set(windows(words, min(length, len(words)))) if words else set())
        )
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        overlap = len(shingles_a & shingles_b)
        if 100 * overlap >= 80 * (len(shingles_a) + len(shingles_b) - overlap):
            merged = groups[id_a] | groups[id_b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


def secret_spans(text: str | None) -> list[tuple]:
    text = text or ""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(ngrams := windows(words, 8))
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def remove_repeated_spans(docs: list[tuple], length: int) -> list[tuple]:
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in docs if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in windows(split_words(text), length):
            first_doc_ids.setdefault(ngram, doc_id)
    rows = []
    for doc_id, text in docs:
        words = split_words(text)
        starts = [
            i
            for i, ngram in enumerate(windows(words, length))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(length)}
        rows.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return rows


def pii_spans(text: str | None) -> list[tuple]:
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(
                n if i % 2 == 0 else 2 * n - 9 * (n > 4)
                for i, n in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def count_phrases(text: bytes, sample: bytes) -> int:
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


def source_divergence(
    docs: list[tuple], min_docs: int = 10, top_terms: int = 10
) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    postings = defaultdict(lambda: defaultdict(set))
    for doc_id, text, lang, source in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lowercase(text))
        counts[lang or ""][source or ""].update(terms)
        for term in terms:
            postings[lang or ""][term].add(doc_id)

    def compute_proportions(term_counts, vocab):
        total = sum(term_counts[term] for term in vocab)
        return {
            term: 1 + 10**9 * (term_counts[term] + 2) // (total + 2 * len(vocab))
            for term in vocab
        }

    def chi_square_term(p, q):
        return (p - q) ** 2 // (p + q)

    def rank_items(scores):
        sorted_items = sorted(
            scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
        )
        return [
            (item, value, rank) for rank, (item, value) in enumerate(sorted_items, 1)
        ]

    rows = []
    for lang, source_counts in counts.items():
        vocab = [term for term, ids in postings[lang].items() if len(ids) >= min_docs]
        distributions = {
            source: compute_proportions(term_counts, vocab)
            for source, term_counts in source_counts.items()
        }
        q = compute_proportions(sum(source_counts.values(), Counter()), vocab)
        for source, p in distributions.items():
            pairs = {
                other: sum(
                    chi_square_term(p[t], distributions[other][t]) for t in vocab
                )
                for other in distributions
                if other != source
            }
            terms = {
                t: chi_square_term(p[t], q[t])
                for t in vocab
                if source_counts[source][t] and p[t] > q[t]
            }
            rows += [(lang, source, "pair", *entry) for entry in rank_items(pairs)]
            rows += [
                (lang, source, "term", *entry)
                for entry in rank_items(terms)[:top_terms]
            ]
    return rows


def without_repeated_bytes(
    docs: list[tuple], length: int, keep_first: bool
) -> list[tuple]:
    substring_index = defaultdict(list)
    for doc_id, text in sorted(
        {(doc_id, (text or "").encode()) for doc_id, text in docs if doc_id is not None}
    ):
        for start in range(len(text) - length + 1):
            substring_index[text[start : start + length]].append((doc_id, text, start))
    removal_masks = {
        (doc_id, (text or "").encode()): bytearray(len((text or "").encode()))
        for doc_id, text in docs
    }
    for occurrences in substring_index.values():
        for doc_id, text, start in (
            occurrences[keep_first:] if len(occurrences) > 1 else ()
        ):
            removal_masks[doc_id, text][start : start + length] = b"\1" * length
    rows = []
    for doc_id, text in docs:
        mask = removal_masks[doc_id, (text := (text or "").encode())]
        deduplicated = bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )
        rows.append(
            (
                doc_id,
                len(text),
                sum(mask),
                [match.span() for match in re.finditer(b"\1+", mask)],
                deduplicated,
            )
        )
    return rows


def importance_ranks(
    docs: list[tuple],
    target: list,
    max_words: int,
    num_buckets: int = 10_000,
    top_percent: int = 10,
) -> list:
    def hash_ngrams(text, max_n=max_words):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lowercase(text))
        return [
            zlib.crc32(" ".join(ngram).encode()) % num_buckets
            for n in range(1, max_n + 1)
            for ngram in windows(words, n)
        ]

    raw_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    raw_total = raw_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }
    rows, eligible = [], []
    for doc_id, text in docs:
        doc_buckets = hash_ngrams(text)
        weight = sum(log_ratios[bucket] for bucket in doc_buckets) // max(
            len(doc_buckets), 1
        )
        uniform = (int(sha256(f"2024:{doc_id}")[:8], 16) + 0.5) / 2**32
        score = (
            None
            if doc_id is None
            else weight + math.floor(-1000 * math.log(-math.log(uniform)))
        )
        rows.append([doc_id, len(doc_buckets), weight, score, None])
        if doc_id is not None and len(hash_ngrams(text, 1)) >= 20:
            eligible.append(rows[-1])
    eligible.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(eligible[: top_percent * len(eligible) // 100], 1):
        row[4] = rank
    return list(map(tuple, rows))
