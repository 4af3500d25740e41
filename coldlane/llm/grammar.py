"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 2000)."""

from typing import NamedTuple

import numpy as np

from coldlane.llm.arrays import lengths_to_offsets, run_offsets

# A rule costs three integers to store and saves one per use.
MIN_USES = 4

# A symbol pair and its position are packed into one 64-bit sort key.
_BITS = 21
_MASK = (1 << _BITS) - 1
MAX_TOKENS = 1 << (_BITS - 1)


class Grammar(NamedTuple):
    """A compressed symbol sequence and the rules that expand it to token ids.

    A symbol `s < len(terminals)` is the token id `terminals[s]`. Any other symbol refers to rule
    `r = s - len(terminals)`, which expands to `left[r]` followed by `right[r]` and produces
    `lengths[r]` token ids in total.
    """

    terminals: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray


def _overlapping_pair_indices(pairs: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of every second pair in single-symbol runs, e.g. the middle of `aaaa`."""
    repeats = np.flatnonzero(pairs[1:] == pairs[:-1]) + 1
    repeats = repeats[positions[repeats] == positions[repeats - 1] + 1]
    run_bounds = run_offsets(repeats - np.arange(len(repeats)))
    index_in_run = np.arange(len(repeats)) - np.repeat(
        run_bounds[:-1], np.diff(run_bounds)
    )
    return repeats[index_in_run % 2 == 0]


def _select_replacements(
    pairs: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Select the occurrences to replace: frequent pairs that do not overlap a more frequent pair.

    Returns the pairs for the new rules, the indices of the selected occurrences, the rule index
    of each occurrence, and a mask over `pairs` marking the frequent ones.
    """
    sorted_keys = np.sort(pairs << _BITS | np.arange(len(pairs)))
    run_bounds = run_offsets(sorted_keys >> _BITS)
    counts = np.diff(run_bounds)
    is_frequent = counts >= MIN_USES
    occurrences = sorted_keys[np.repeat(is_frequent, counts)] & _MASK
    frequent_pairs = sorted_keys[run_bounds[:-1][is_frequent]] >> _BITS
    counts = counts[is_frequent]
    # Break ties pseudo-randomly so a long repeated sequence shrinks by a third each round.
    priority_order = np.lexsort((np.random.default_rng(0).random(len(counts)), counts))
    ranks = np.empty(len(counts), np.int32)
    ranks[priority_order] = np.arange(1, len(counts) + 1)
    priority = np.zeros(len(pairs), np.int32)
    priority[occurrences] = np.repeat(ranks, counts)
    is_candidate = priority > 0
    priority[_overlapping_pair_indices(pairs, positions)] = 0
    is_disjoint = np.diff(positions) > 1
    is_selected = priority > 0
    is_selected[1:] &= is_disjoint | (priority[1:] > priority[:-1])
    is_selected[:-1] &= is_disjoint | (priority[:-1] > priority[1:])
    selected = np.flatnonzero(is_selected)
    selected_ranks = priority[selected] - 1
    has_min_uses = np.bincount(selected_ranks, minlength=len(counts)) >= MIN_USES
    is_replaced = has_min_uses[selected_ranks]
    return (
        frequent_pairs[priority_order[has_min_uses]],
        selected[is_replaced],
        (np.cumsum(has_min_uses) - 1)[selected_ranks[is_replaced]],
        is_candidate,
    )


def compress(token_ids: np.ndarray) -> Grammar:
    """Repeatedly replace frequent pairs with new symbols until no new rule saves space.

    Each round replaces many pairs at once; when two overlap, the more frequent takes precedence.
    An infrequent pair can never become part of a frequent one, so it is not counted again.
    """
    if len(token_ids) > MAX_TOKENS:
        raise ValueError(f"a shard holds at most {MAX_TOKENS} ids")
    is_present = np.bincount(token_ids) > 0
    terminals = np.flatnonzero(is_present)
    symbols = (np.cumsum(is_present, dtype=np.int32) - 1)[token_ids]
    sizes = np.ones(len(terminals), np.int64)
    rules = np.zeros(0, np.int64)
    is_candidate = np.arange(len(symbols)) < len(symbols) - 1
    while len(positions := np.flatnonzero(is_candidate)):
        pairs = symbols[positions].astype(np.int64) << _BITS | symbols[1:][positions]
        new_rules, selected, rule_indices, is_candidate[positions] = (
            _select_replacements(pairs, positions)
        )
        if not len(new_rules):
            break
        starts = positions[selected]
        symbols[starts], is_candidate[starts] = (
            len(sizes) + rule_indices,
            is_candidate[starts + 1],
        )
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[starts + 1] = False
        keep_indices = np.flatnonzero(keep_mask)
        symbols = symbols[keep_indices]
        is_candidate = is_candidate[keep_indices]
        sizes = np.append(sizes, sizes[new_rules >> _BITS] + sizes[new_rules & _MASK])
        rules = np.append(rules, new_rules)
    return Grammar(
        terminals, rules >> _BITS, rules & _MASK, sizes[len(terminals) :], symbols
    )


def expand(grammar: Grammar, start: int = 0, stop: int = MAX_TOKENS) -> np.ndarray:
    """Decompress the token ids in `[start, stop)`, expanding only the symbols that cover them."""
    terminals, left, right, lengths, symbols = grammar
    sizes = np.append(np.ones(len(terminals), np.int64), lengths)
    offsets = lengths_to_offsets(sizes[symbols])
    first = np.searchsorted(offsets, start, "right") - 1
    last = max(first, np.searchsorted(offsets[:-1], stop))
    symbols = symbols[first:last]
    positions = offsets[first:last] - offsets[first]
    expanded = np.empty(offsets[last] - offsets[first], np.int64)
    while len(symbols):
        expanded[positions] = symbols
        nonterminals = np.flatnonzero(symbols >= len(terminals))
        rule_indices = symbols[nonterminals] - len(terminals)
        positions = positions[nonterminals]
        symbols = np.append(left[rule_indices], right[rule_indices])
        positions = np.append(
            positions, positions + sizes[symbols[: len(rule_indices)]]
        )
    return terminals[
        expanded[start - offsets[first] : max(start, stop) - offsets[first]]
    ]
