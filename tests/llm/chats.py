"""Pure-Python reference implementation of conversation repair, used to verify the operator."""

import heapq
import re
from hashlib import sha256
from itertools import pairwise

from linkhealth.llm.role_viterbi import EditCosts

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_summary(turns: list[tuple], costs: EditCosts = EditCosts()) -> tuple:
    """Return the expected `summarize_repairs` row, without the id, for `turn, role, text` rows."""
    turns = [(turn, role or "", text or "") for turn, role, text in turns]
    turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    defects, seen = [], set()
    for _, role, text in turns:
        non_space_chars = re.findall("[^\x20\x09-\x0d]", text)
        if not non_space_chars:
            defects.append("blank")
        elif (role, text) in seen:
            defects.append("duplicate")
        else:
            defects.append(None if non_space_chars[-1] in ".!?" else "truncated")
        seen.add((role, text))

    turn_numbers = {turn for turn, *_ in turns} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, edit_ops, lines = find_min_cost_edits(turns, defects, costs)
    defect_counts = map(defects.count, ("blank", "duplicate", "truncated"))
    digest = sha256("\n".join(lines).encode()).hexdigest()
    return (
        n_gaps if n_gaps < 2**63 else None,
        *defect_counts,
        n_invalid,
        cost,
        edit_ops,
        digest,
    )


def find_min_cost_edits(turns: list[tuple], defects: list, costs: EditCosts) -> tuple:
    """Find the cheapest edits that yield a valid role sequence, using uniform-cost search.

    Ties are broken by the lexicographic order of the edit codes.
    """
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, edit_ops, pos, role_codes, lines = heapq.heappop(queue)
        if pos == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, edit_ops, lines
        state = pos, role_codes[-1:]
        if state in visited or not re.fullmatch("s?(ua)*u?", role_codes):
            continue
        visited.add(state)
        edits = [("I", costs.insert, role, "") for role in ("user", "assistant")]
        if pos < len(turns):
            heapq.heappush(
                queue, (cost + costs.delete, edit_ops + "D", pos + 1, role_codes, lines)
            )
        if pos < len(turns) and defects[pos] in (None, "truncated"):
            (_, original_role, text), penalty = turns[pos], costs.truncated * bool(
                defects[pos]
            )
            edits += [
                ("R", costs.rerole + penalty, role, text)
                for role in ("user", "assistant")
            ]
            edits += [("K", penalty, original_role, text)] if original_role else []
        for op, op_cost, role, text in edits:
            repaired = role_codes + role[0], (*lines, f"{role}:{text}")
            heapq.heappush(
                queue, (cost + op_cost, edit_ops + op, pos + (op != "I"), *repaired)
            )
