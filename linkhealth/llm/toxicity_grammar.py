"""A grammar for toxic clauses, composed of five transducers over word classes.

The insult and threat transducers rewrite their matches to `ATTACK` and assign a weight. The
negation and reported-speech transducers cancel most of that weight and rewrite `ATTACK` to `WORD`.
The target transducer adds weight to any remaining attacks that are directed at a person.
"""

from collections.abc import Iterator
from functools import reduce

from linkhealth.llm.transducers import Arc, Transducer

WORD = "word"
INSULT = "insult"
VIOLENCE = "violence"
FIGURATIVE = "figurative"
HARM = "harm"
INTENT = "intent"
TARGET = "target"
SPEAKER = "speaker"
NEGATION = "negation"
OPINION = "opinion"
REPORT = "report"
FILLER = "filler"
DETERMINER = "determiner"
PAUSE = "pause"
CONTRAST = "contrast"

# Non-lexical symbols: the boundary of a closed quotation, and a matched insult or threat.
QUOTE = "quote"
ATTACK = "attack"

THREAT_VERBS = (VIOLENCE, FIGURATIVE, HARM)

# English words for each class. Additional insults, in any language, are learned from labels.
ENGLISH_LEXICON = {
    INSULT: (
        "idiot idiots moron morons imbecile cretin loser losers scum scumbag jerk bastard bitch "
        "asshole dumbass stupid dumb pathetic worthless disgusting"
    ),
    VIOLENCE: "kill murder stab strangle lynch hurt torture rape",
    FIGURATIVE: "shoot hang punch",
    HARM: "die dead suffer rot killed murdered shot hanged",
    INTENT: "will gonna going should must deserve deserves hope want i'll we'll go",
    TARGET: "you you're you'll your yourself yourselves he he's him she she's her they them",
    SPEAKER: "i i've we we've",
    NEGATION: "not no never nobody isn't aren't wasn't weren't don't doesn't didn't won't wouldn't",
    OPINION: "think thinks thought believe believes consider say saying call calling mean",
    REPORT: "said says called calls wrote writes shouted yelled claimed quoted reported threatened",
    FILLER: "all both each every any one two last single lot rest of just already always have had",
    DETERMINER: "a an the some another my our",
    PAUSE: ",",
    CONTRAST: "but yet however though although whereas anyway",
}

_ALPHABET = (WORD, *ENGLISH_LEXICON, QUOTE, ATTACK)

# Maximum number of intervening words between the parts of a pattern.
_SCOPE_WORDS = 3

_ATTACK_WEIGHT = 1.0
_TARGET_WEIGHT = 1.0
_NEGATION_WEIGHT = -0.95
_REPORTED_SPEECH_WEIGHT = -0.85

# Weight multiplier for threat verbs, on the same scale as the learned insult severities.
THREAT_SEVERITY = 2.0


def build_clause_grammar() -> Transducer:
    """Build the five transducers and compose them into one."""
    transducers = (
        Transducer.tabulate(_ALPHABET, None, _insult_arcs),
        Transducer.tabulate(
            _ALPHABET,
            (0, False, None),
            _threat_arcs,
            lambda state: state[2] not in THREAT_VERBS,
        ),
        Transducer.tabulate(_ALPHABET, (0, False), _negation_arcs),
        Transducer.tabulate(_ALPHABET, "own", _reported_speech_arcs),
        Transducer.tabulate(
            _ALPHABET, (False, False), _target_arcs, lambda state: not state[1]
        ),
    )
    return reduce(Transducer.compose, transducers)


def _insult_arcs(state: None, symbol: str) -> Iterator[Arc]:
    yield (ATTACK, _ATTACK_WEIGHT, state) if symbol == INSULT else (symbol, 0.0, state)


def _threat_arcs(state: tuple[int, bool, str | None], symbol: str) -> Iterator[Arc]:
    """Match intent, violence and a target ("will hurt all of you"), or a target, intent and harm.

    A figurative verb with a second object ("will shoot you an email") is not a threat. To detect
    this, `pending` holds the class of a verb that still needs a target, or `TARGET` immediately
    after the target of a figurative verb.
    """
    intent_scope, has_target, pending = state
    has_target = has_target or symbol == TARGET
    next_scope = _SCOPE_WORDS + 1 if symbol == INTENT else max(intent_scope - 1, 0)
    if pending in THREAT_VERBS:
        if symbol in (FILLER, DETERMINER):
            yield symbol, 0.0, (next_scope, has_target, pending)
        elif symbol == TARGET:
            yield symbol, 0.0, (
                next_scope,
                has_target,
                TARGET if pending == FIGURATIVE else None,
            )
    elif pending != TARGET or symbol != DETERMINER:
        yield symbol, 0.0, (next_scope, has_target, None)
        if intent_scope and symbol in THREAT_VERBS and (symbol != HARM or has_target):
            next_pending = None if symbol == HARM else symbol
            yield ATTACK, _ATTACK_WEIGHT, (next_scope, has_target, next_pending)


def _negation_arcs(state: tuple[int, bool], symbol: str) -> Iterator[Arc]:
    """Discount attacks within a few words after a negation, up to a pause, contrast or target.

    A negated opinion, report or intent ("don't think you are") extends the scope past targets.
    """
    remaining_scope, is_extended = state
    if symbol == NEGATION:
        yield symbol, 0.0, (_SCOPE_WORDS + 1, False)
    elif (
        not remaining_scope
        or symbol in (PAUSE, CONTRAST)
        or symbol == TARGET
        and not is_extended
    ):
        yield symbol, 0.0, (0, False)
    elif symbol in (OPINION, REPORT, INTENT):
        yield symbol, 0.0, (_SCOPE_WORDS + 1, True)
    elif symbol == ATTACK:
        yield WORD, _NEGATION_WEIGHT, (remaining_scope - 1, is_extended)
    else:
        yield symbol, 0.0, (remaining_scope - 1, is_extended)


def _reported_speech_arcs(voice: str, symbol: str) -> Iterator[Arc]:
    """Discount attacks inside a quotation or after a reporting verb.

    Reported speech ends at a contrast word. First-person reports ("I just said") keep full weight.
    """
    if symbol == ATTACK and voice in ("quoted", "reported"):
        yield WORD, _REPORTED_SPEECH_WEIGHT, voice
    elif symbol == QUOTE:
        yield symbol, 0.0, "own" if voice == "quoted" else "quoted"
    elif voice == "quoted" or voice == "reported" and symbol != CONTRAST:
        yield symbol, 0.0, voice
    elif symbol == SPEAKER or voice == "first person" and symbol == FILLER:
        yield symbol, 0.0, "first person"
    else:
        yield symbol, 0.0, "reported" if symbol == REPORT and voice == "own" else "own"


def _target_arcs(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
    """Add weight to an attack if a target appears before or after it in the clause."""
    has_target, needs_target = state
    if symbol == TARGET:
        yield symbol, 0.0, (True, False)
        return
    yield symbol, 0.0, state
    if symbol == ATTACK:
        yield symbol, _TARGET_WEIGHT, (has_target, needs_target or not has_target)
