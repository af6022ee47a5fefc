"""Plain Python reference implementations that compute the expected query results.

Each function is named after a query and takes the reference model and the data directory.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import date, datetime
from fractions import Fraction
from itertools import combinations, permutations

import pyarrow.parquet as pq

from tests.brute_force import (
    ReferenceModel,
    extract_terms,
    tokenize_text,
    classify_line,
)

SIZES = (10, 25, 75, 200)


def contingency_table(model, data_dir):
    for (category, term), a in model.n_tc.items():
        b = model.n_t[term] - a
        c = model.n_c[category] - a
        yield category, term, a, b, c, model.n - a - b - c


def saved_counts_audit(model, data_dir):
    for batch_id, rows in _group_by(
        _table(data_dir, "saved_counts"), lambda r: r["batch_id"]
    ).items():
        stored = Counter()
        derived = Counter()
        pair_counts = Counter()
        for _, kind, category, term, n in map(dict.values, rows):
            if kind == "N":
                stored["corpus", ""] += n
            elif kind == "T" and term is not None:
                stored["term", term] += n
            elif kind == "C" and category is not None:
                stored["category", category] += n
                derived["corpus", ""] += n
            elif kind == "TC" and None not in (category, term):
                pair_counts[category, term] += n
        for (category, term), n in pair_counts.items():
            derived["term", term] += n
            derived["category", category] = max(derived["category", category], n)
        for key in {*stored, *derived}:
            if stored[key] < derived[key] or (
                stored[key] > derived[key] and key[0] != "category"
            ):
                yield batch_id, *key, stored[key], derived[key]


def stopword_usage(model, data_dir):
    token_counts = [
        Counter(tokenize_text(review["review_text"])) for review in model.reviews
    ]
    for list_name, words in _read_stopword_lists(data_dir).items():
        for word in words:
            occurrences = [counts[word] for counts in token_counts if word in counts]
            yield list_name, word, sum(occurrences), len(occurrences), extract_terms(
                word
            ) == [word]


def stopword_candidates(model, data_dir):
    for term, n_t in model.n_t.items():
        if 50 * n_t >= model.n:
            cramers_v = math.sqrt(_multiclass_chi2(model, term) / model.n)
            yield term, n_t, cramers_v, cramers_v <= 0.1


def stopword_list_comparison(model, data_dir):
    baseline = _select_terms(model)
    for list_name, words in {None: (), **_read_stopword_lists(data_dir)}.items():
        reviews = [
            {**r, "terms": extract_terms(r["review_text"], words)}
            for r in model.reviews
        ]
        for (category, term), (rank, chi2) in _select_terms(
            ReferenceModel(reviews)
        ).items():
            yield list_name, category, rank, term, chi2, (category, term) in baseline


def token_filter_funnel(model, data_dir):
    stopwords = _read_stopword_lists(data_dir)["standard"]
    for category, reviews in _group_by(model.reviews, lambda r: r["category"]).items():
        tokens = [
            token
            for review in reviews
            for token in tokenize_text(review["review_text"])
        ]
        n_short = sum(len(token) == 1 for token in tokens)
        n_stop = sum(len(token) > 1 and token in stopwords for token in tokens)
        n_kept = sum(len(review["terms"]) for review in reviews)
        n_duplicates = len(tokens) - n_short - n_stop - n_kept
        n_empty = sum(not review["terms"] for review in reviews)
        yield category, len(reviews), len(
            tokens
        ), n_short, n_stop, n_duplicates, n_kept, n_empty


def vocabulary_growth(model, data_dir):
    seen_terms, seen_pairs = set(), set()
    by_month = _group_by(
        _get_dated_reviews(model), lambda r: r["reviewed_at"].date().replace(day=1)
    )
    for month in sorted(by_month):
        month_model = ReferenceModel(by_month[month])
        n_new = len(month_model.n_t.keys() - seen_terms)
        seen_terms.update(month_model.n_t)
        seen_pairs.update(month_model.n_tc)
        yield month, month_model.n, len(month_model.n_t), n_new, len(seen_terms), len(
            seen_pairs
        )


def pruned_top_terms(model, data_dir):
    selection = _select_terms(
        model, lambda _, term: 5 <= model.n_t[term] <= model.n / 10
    )
    return [
        (c, rank, t, model.n_t[t], chi2) for (c, t), (rank, chi2) in selection.items()
    ]


def global_top_terms(model, data_dir):
    scores = {
        t: _multiclass_chi2(model, t) for t, n_t in model.n_t.items() if n_t < model.n
    }
    top_terms = sorted(scores, key=lambda term: (-round(scores[term], 6), term))[:2000]
    return [
        (r, t, model.n_t[t], scores[t], t in model.dictionary)
        for r, t in enumerate(top_terms, 1)
    ]


def top_terms_by_rating(model, data_dir):
    rated_reviews = [
        review for review in model.reviews if review["rating"] in range(1, 6)
    ]
    for category, reviews in _group_by(rated_reviews, lambda r: r["category"]).items():
        rating_model = ReferenceModel(
            [{**review, "category": review["rating"]} for review in reviews]
        )
        for (rating, term), (rank, chi2) in _select_terms(rating_model).items():
            yield category, rating, rank, term, chi2


def category_pair_terms(model, data_dir):
    groups = _group_by(model.reviews, lambda r: r["category"])
    for category, other_category in permutations(groups, 2):
        for rank, term, _, _, chi2 in _rank_contrasting_terms(
            groups[category], groups[other_category]
        ):
            yield category, other_category, rank, term, chi2


def trending_terms(model, data_dir):
    def category_quarter_key(review):
        reviewed_at = review["reviewed_at"]
        return review["category"], 4 * reviewed_at.year + (reviewed_at.month - 1) // 3

    groups = _group_by(_get_dated_reviews(model), category_quarter_key)
    for (category, quarter), current in groups.items():
        baseline = [
            r for lag in range(1, 5) for r in groups.get((category, quarter - lag), [])
        ]
        quarter_start = date(quarter // 4, 3 * (quarter % 4) + 1, 1)
        yield from (
            (category, quarter_start, *row)
            for row in _rank_contrasting_terms(current, baseline)
        )


def selection_changes(model, data_dir):
    reviews = {r["review_id"]: r for r in model.reviews}
    stopwords = _read_stopword_lists(data_dir)["standard"]
    edits = sorted(
        _table(data_dir, "review_edits"), key=lambda e: (e["edited_at"], e["edit_id"])
    )
    for edit in edits:
        updated_review = _make_review(edit["category"], edit["review_text"], stopwords)
        reviews[edit["review_id"]] = None if edit["is_delete"] else updated_review
    old = _select_terms(model)
    new = _select_terms(ReferenceModel(list(filter(None, reviews.values()))))
    for pair in {*old, *new}:
        ranks, scores = zip(
            old.get(pair, (None, None)), new.get(pair, (None, None)), strict=True
        )
        if None in ranks:
            yield *pair, *ranks, *scores, "left" if pair in old else "entered"
        else:
            yield *pair, *ranks, *scores, "same" if ranks[0] == ranks[1] else "moved"


def selection_stability(model, data_dir):
    full_selection = _select_terms(model)
    fold_selections = [
        _select_terms(
            ReferenceModel([r for r in model.reviews if r["review_id"] % 5 != n])
        )
        for n in range(5)
    ]
    for pair in set(full_selection).union(*fold_selections):
        ranks = [
            selection[pair][0] for selection in fold_selections if pair in selection
        ]
        rank_range = min(ranks, default=None), max(ranks, default=None)
        yield *pair, full_selection.get(pair, [None])[0], len(ranks), *rank_range


def yearly_selection_drift(model, data_dir):
    groups = _group_by(
        _get_dated_reviews(model), lambda review: review["reviewed_at"].year
    )
    selections = {
        year: _select_terms(ReferenceModel(reviews)) for year, reviews in groups.items()
    }
    for year, selection in selections.items():
        for (category, term), (rank, chi2) in selection.items():
            previous_rank = selections.get(year - 1, {}).get((category, term), [None])[
                0
            ]
            n_years = sum((category, term) in other for other in selections.values())
            yield year, category, rank, term, chi2, previous_rank, n_years


def dictionary_coverage(model, data_dir):
    for k in SIZES:
        dictionary = _build_dictionary(model, k)
        for category, reviews in _group_by(
            model.reviews, lambda r: r["category"]
        ).items():
            category_terms = set(model.ranking.get(category, [])[:k])
            covered_counts = [
                sum(bool(s & set(r["terms"])) for r in reviews)
                for s in (category_terms, dictionary)
            ]
            yield k, category, len(dictionary), len(reviews), *covered_counts


def term_concentration(model, data_dir):
    for pair, reviews in _iter_reviews_by_selected_pair(model):
        product_counts = Counter(
            r["product_id"] for r in reviews if r["product_id"] is not None
        )
        reviewers = {review["reviewer_id"] for review in reviews} - {None}
        top_product = max(sorted(product_counts), key=product_counts.get, default=None)
        share = product_counts[top_product] / len(reviews) if product_counts else None
        yield *pair, len(reviews), len(product_counts), len(
            reviewers
        ), top_product, share


def term_examples(model, data_dir):
    def recency_key(review):
        return (
            datetime.max - (review["reviewed_at"] or datetime.min),
            review["review_id"],
        )

    for (category, term), reviews in _iter_reviews_by_selected_pair(model):
        for rank, review in enumerate(sorted(reviews, key=recency_key)[:3], 1):
            tokens = tokenize_text(review["review_text"])
            pos = tokens.index(term)
            snippet = " ".join(tokens[max(pos - 5, 0) : pos + 6])
            yield category, term, rank, review["review_id"], snippet


def category_similarity(model, data_dir):
    vectors = defaultdict(dict)
    for (category, term), n_tc in model.n_tc.items():
        vectors[category][term] = n_tc * math.log(model.n / model.n_t[term])
    for a, b in combinations(sorted(model.n_c), 2):
        shared_terms = vectors[a].keys() & vectors[b].keys()
        norm_product = math.hypot(*vectors[a].values()) * math.hypot(
            *vectors[b].values()
        )
        cosine = sum(vectors[a][t] * vectors[b][t] for t in shared_terms) / (
            norm_product or 1
        )
        shared_selected = set(model.selection.get(a, [])).intersection(
            model.selection.get(b, [])
        )
        yield a, b, cosine, len(shared_terms), len(shared_selected)


def review_tfidf(model, data_dir):
    dictionary = set(model.dictionary)
    for review in model.reviews:
        tf = Counter(
            token
            for token in tokenize_text(review["review_text"])
            if token in dictionary
        )
        tfidf = {
            term: n * (1 + math.log(model.n / model.n_t[term]))
            for term, n in tf.items()
        }
        norm = math.hypot(*tfidf.values())
        yield from (
            (review["review_id"], term, tf[term], tfidf[term] / norm) for term in tf
        )


def naive_bayes_model(model, data_dir):
    for category, (log_prior, log_likelihoods) in _fit_naive_bayes(
        ReferenceModel(_get_labelled_reviews(model))
    ).items():
        yield from (
            (category, term, log_prior, value)
            for term, value in log_likelihoods.items()
        )


def holdout_evaluation(model, data_dir):
    splits = _group_by(
        _get_labelled_reviews(model), lambda review: review["arrived_at"].year >= 2024
    )
    label_pairs = _get_true_and_predicted_labels(
        _fit_naive_bayes(ReferenceModel(splits[False])), splits[True]
    )
    for label in {label for pair in label_pairs for label in pair}:
        n_true, n_predicted = (
            sum(pair[i] == label for pair in label_pairs) for i in (0, 1)
        )
        n_correct = label_pairs.count((label, label))
        precision_recall = [n_correct / n if n else None for n in (n_predicted, n_true)]
        yield label, n_true, n_predicted, n_correct, *precision_recall, 2 * n_correct / (
            n_true + n_predicted
        )


def tune_selection_size(model, data_dir):
    reviews = _get_labelled_reviews(model)
    n_correct = Counter()
    for fold, test_reviews in _group_by(
        reviews, lambda review: review["review_id"] % 3
    ).items():
        train_model = ReferenceModel(
            [review for review in reviews if review["review_id"] % 3 != fold]
        )
        for k in SIZES:
            n_correct[k] += sum(
                a == b
                for a, b in _get_true_and_predicted_labels(
                    _fit_naive_bayes(train_model, k), test_reviews
                )
            )
    best_k = max(SIZES, key=n_correct.get)
    return [
        (k, len(reviews), n_correct[k], n_correct[k] / len(reviews), k == best_k)
        for k in SIZES
    ]


def delivery_drift(model, data_dir):
    def to_text(value):
        is_str_or_null = value is None or isinstance(value, str)
        return (
            value
            if is_str_or_null
            else json.dumps(value, separators=",:", ensure_ascii=False)
        )

    def entropy(counts):
        total = counts.total()
        return -sum(n / total * math.log2(n / total) for n in counts.values())

    def js_divergence(left, right):
        if not (left and right):
            return None
        totals = left.total(), right.total()
        mixture = Counter(
            {
                key: left[key] * totals[1] + right[key] * totals[0]
                for key in left + right
            }
        )
        return entropy(mixture) - (entropy(left) + entropy(right)) / 2

    stopwords = _read_stopword_lists(data_dir)["standard"]
    for file_name, rows in _group_by(
        _table(data_dir, "review_lines"), lambda r: r["file_name"]
    ).items():
        records = [
            json.loads(r["raw_line"])
            for r in rows
            if classify_line(r["raw_line"]) == "valid"
        ]
        field_pairs = [
            map(to_text, (r.get("category"), r.get("reviewText"))) for r in records
        ]
        file_model = ReferenceModel(
            [_make_review(*fields, stopwords) for fields in field_pairs]
        )
        unseen_counts = len(file_model.n_t.keys() - model.n_t.keys()), len(
            file_model.n_c.keys() - model.n_c.keys()
        )
        divergences = js_divergence(file_model.n_c, model.n_c), js_divergence(
            file_model.n_t, model.n_t
        )
        yield file_name, file_model.n, len(file_model.n_t), *unseen_counts, *divergences


def spelling_variants(model, data_dir):
    doc_freq = {term: n_t for term, n_t in model.n_t.items() if len(term) >= 4}
    replacements = ["", *set("".join(doc_freq))]
    matched = set()
    for canonical in sorted(
        (t for t in doc_freq if doc_freq[t] >= 10), key=lambda t: (-doc_freq[t], t)
    ):
        splits = [
            (canonical[:i], canonical[i + n :])
            for i in range(len(canonical) + 1)
            for n in (0, 1)
        ]
        edits = {
            prefix + char + suffix for prefix, suffix in splits for char in replacements
        }
        for term in edits & doc_freq.keys():
            if term not in matched and doc_freq[canonical] >= 10 * doc_freq[term]:
                matched.add(term)
                yield term, doc_freq[term], canonical, doc_freq[
                    canonical
                ], term in model.dictionary


def _table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _read_stopword_lists(data_dir: str) -> dict[str, set[str]]:
    lists = _group_by(
        _table(data_dir, "stopword_lines"), lambda line: line["list_name"]
    )
    return {
        k: {r["raw_line"].strip().casefold() for r in v} - {""}
        for k, v in lists.items()
    }


def _group_by(rows: Iterable[dict], key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def _make_review(category: str | None, text: str | None, stopwords: set[str]) -> dict:
    category = "Unknown" if category is None else category.strip()
    return {"category": category, "terms": extract_terms(text, stopwords)}


def _get_dated_reviews(model: ReferenceModel) -> list[dict]:
    return [review for review in model.reviews if review["reviewed_at"]]


def _get_labelled_reviews(model: ReferenceModel) -> list[dict]:
    return [
        review for review in model.reviews if review["category"] not in ("", "Unknown")
    ]


def _build_dictionary(model: ReferenceModel, k: int) -> set[str]:
    return {term for terms in model.ranking.values() for term in terms[:k]}


def _select_terms(
    model: ReferenceModel, predicate: Callable = lambda category, term: True
) -> dict:
    """Return the rank and score of each selected (category, term) pair."""
    return {
        (category, term): (rank, model.scores[category, term])
        for category, terms in model.ranking.items()
        for rank, term in enumerate(
            [t for t in terms if predicate(category, t)][:75], 1
        )
    }


def _rank_contrasting_terms(own: list[dict], baseline: list[dict]) -> Iterator[tuple]:
    groups = {"own": own, "other": baseline}
    model = ReferenceModel(
        [{**review, "category": group} for group in groups for review in groups[group]]
    )

    def is_overrepresented(group, term):
        return group == "own" and model.n_tc[group, term] * model.n > model.n_t[
            term
        ] * len(own)

    for (_, term), (rank, chi2) in _select_terms(model, is_overrepresented).items():
        yield rank, term, model.n_tc["own", term], model.n_tc["other", term], chi2


def _iter_reviews_by_selected_pair(
    model: ReferenceModel,
) -> Iterator[tuple[tuple[str, str], list[dict]]]:
    groups = _group_by(model.reviews, lambda review: review["category"])
    for category, term in _select_terms(model):
        yield (category, term), [
            review for review in groups[category] if term in review["terms"]
        ]


def _multiclass_chi2(model: ReferenceModel, term: str) -> float:
    p = Fraction(model.n_t[term], model.n)
    numerator = sum(
        (model.n_tc[c, term] - n_c * p) ** 2 / n_c for c, n_c in model.n_c.items()
    )
    return float(numerator / (p * (1 - p))) if p < 1 else 0.0


def _fit_naive_bayes(
    model: ReferenceModel, k: int = 75
) -> dict[str, tuple[float, dict[str, float]]]:
    dictionary = _build_dictionary(model, k)
    classifier = {}
    for category, n_c in model.n_c.items():
        smoothed_counts = Counter(
            {term: model.n_tc[category, term] + 1 for term in dictionary}
        )
        total = smoothed_counts.total()
        log_likelihoods = {
            term: math.log(n / total) for term, n in smoothed_counts.items()
        }
        classifier[category] = math.log(n_c / model.n), log_likelihoods
    return classifier


def _get_true_and_predicted_labels(
    classifier: dict, reviews: list[dict]
) -> list[tuple[str, str]]:
    """Return the true and predicted category of each review."""
    label_pairs = []
    for review in reviews:
        scores = {
            category: log_prior
            + sum(log_likelihoods.get(term, 0) for term in review["terms"])
            for category, (log_prior, log_likelihoods) in classifier.items()
        }
        tie_threshold = max(scores.values()) - 1e-9
        label_pairs.append(
            (review["category"], min(c for c in scores if scores[c] >= tie_threshold))
        )
    return label_pairs
