"""Front coding of sorted strings, and a k-way merge that uses longest common prefixes (LCPs).

The merge is the LCP loser tree of Bingmann, Eberle and Sanders, "Engineering parallel string
sorting" (2017).
"""

from collections.abc import Iterable, Iterator, Sequence

FrontCodedString = tuple[int, bytes]

_EXHAUSTED = -1


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, assuming that the first ``known`` bytes match."""
    end = min(len(a), len(b))
    diff_bits = int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end])
    return end - (diff_bits.bit_length() + 7) // 8


def front_encode(sorted_strings: Iterable[bytes]) -> Iterator[FrontCodedString]:
    """Encode each string as its LCP length with the previous string and the remaining bytes."""
    previous = b""
    for string in sorted_strings:
        lcp = common_prefix(previous, string)
        yield lcp, string[lcp:]
        previous = string


def merge_runs(
    runs: Sequence[Iterable[FrontCodedString]],
) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted, front-coded runs, yielding (run index, LCP with the previous string, string).

    Each tree node stores the losing run and the LCP of its head with the string that beat it. Along
    the previous winner's path all LCPs are relative to the same string, so the longer LCP wins
    without a string comparison. Bytes are compared only on a tie, starting after the common prefix.
    """
    n_runs = len(runs)
    readers = [iter(run) for run in runs]
    heads = [b""] * n_runs
    lcps = [0] * n_runs
    losers = [None] * n_runs

    def advance(run: int) -> int | None:
        lcps[run], tail = next(readers[run], (_EXHAUSTED, b""))
        heads[run] = heads[run][: lcps[run]] + tail
        node = n_runs + run
        while node := node >> 1:
            opponent = losers[node]
            if opponent is None:
                losers[node] = run
                return None
            known_lcp = lcps[run]
            if lcps[opponent] > known_lcp:
                losers[node], run = run, opponent
            elif lcps[opponent] == known_lcp != _EXHAUSTED:
                lcp = common_prefix(heads[run], heads[opponent], known_lcp)
                if heads[opponent][lcp : lcp + 1] < heads[run][lcp : lcp + 1]:
                    losers[node], run = run, opponent
                lcps[losers[node]] = lcp
        return run

    winner = None
    for run in range(n_runs):
        winner = advance(run)
    while winner is not None and lcps[winner] != _EXHAUSTED:
        yield winner, lcps[winner], heads[winner]
        winner = advance(winner)
