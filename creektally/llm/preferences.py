"""Formatting chosen and rejected conversations for preference training, with built-in functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creektally.functions.numbers import or_zero
from creektally.llm.columns import evaluate_once, with_struct_fields

_MESSAGES_TYPE = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``opening role after_role text closing between``. ChatML by default."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    between: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


def assemble_conversations(turns: DataFrame) -> DataFrame:
    """From rows of ``conv_id, turn, role, text``, one row per ``conv_id`` with its ``messages``.

    Repeated rows count once. Turns without a number come last, and ties are ordered by role and
    text. Turns without a ``conv_id`` belong to nothing, so each is a conversation of its own. Like
    a document, a conversation is one training example and must fit in one row.
    """
    turn = F.struct(F.isnull("turn"), "turn", F.struct("role", "text").alias("message"))
    stray = F.when(F.isnull("conv_id"), turn).alias("stray")
    messages = F.array_sort(F.collect_set(turn))["message"].alias("messages")
    return turns.groupBy("conv_id", stray).agg(messages).drop("stray")


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Split two conversations at their longest common prefix of turns and render the parts.

    ``chosen`` and ``rejected`` are arrays of ``role`` and ``text``. They are replaced by:

    - ``prompt`` and ``prompt_turns``: the shared turns, rendered once, and their number.
    - ``chosen_completion`` and ``rejected_completion``: the rest. The prompt followed by a
      completion is that whole conversation.
    - ``chosen_mask`` and ``rejected_mask``: the parts of a completion to train on, in code points
      from 0 and without their end. They cover the text and closing marker of the trained role.
    - ``status``: ``ok``; ``identical``; ``one_sided`` if one conversation ends with the prompt; or
      ``different_prompts`` if they part at a turn that is not the trained role's on both sides.

    Every row stays and is treated on its own. A null conversation has no turns, a null text is
    empty, and a null role is ``unknown``. Markers inside a role or text are broken by a space, so
    that content cannot pose as a turn. Input columns that have one of the new names are replaced.
    """

    def split(sides: Column) -> Column:
        chosen, rejected = sides[0], sides[1]
        shared = _count_shared_turns(chosen, rejected)
        return evaluate_once(
            shared,
            lambda turns: _render_prompt_and_completions(
                chosen, rejected, turns, template
            ),
        )

    sides = F.array(
        _clean_messages("chosen", template), _clean_messages("rejected", template)
    )
    return with_struct_fields(pairs, evaluate_once(sides, split)).drop(
        "chosen", "rejected"
    )


def _clean_messages(side: str, template: ChatTemplate) -> Column:
    def defused(content: Column, default: str) -> Column:
        content = F.coalesce(content, F.lit(default))
        for marker in (template.opening, template.closing):
            if len(marker.strip()) > 1:
                content = F.replace(
                    content, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
                )
        return content

    def clean(message: Column) -> Column:
        role = defused(message["role"], template.unknown_role)
        return F.struct(role.alias("role"), defused(message["text"], "").alias("text"))

    return F.coalesce(F.transform(side, clean), F.array().cast(_MESSAGES_TYPE))


def _count_shared_turns(chosen: Column, rejected: Column) -> Column:
    agreement = F.zip_with(chosen, rejected, lambda one, other: one.eqNullSafe(other))
    return (F.array_position(F.array_append(agreement, False), False) - 1).cast("int")


def _render_prompt_and_completions(
    chosen: Column, rejected: Column, shared: Column, template: ChatTemplate
) -> Column:
    rests = {
        "chosen": F.slice(chosen, shared + 1, F.size(chosen)),
        "rejected": F.slice(rejected, shared + 1, F.size(rejected)),
    }
    ours = F.get(chosen, shared)["role"]
    theirs = F.get(rejected, shared)["role"]
    status = (
        F.when(ours.isNull() & theirs.isNull(), "identical")
        .when(ours.isNull() | theirs.isNull(), "one_sided")
        .when((ours == template.trained_role) & (theirs == template.trained_role), "ok")
        .otherwise("different_prompts")
    )
    return F.struct(
        _render_messages(F.slice(chosen, 1, shared), template).alias("prompt"),
        shared.alias("prompt_turns"),
        *(
            _render_messages(rest, template).alias(f"{side}_completion")
            for side, rest in rests.items()
        ),
        *(_mask(rest, template).alias(f"{side}_mask") for side, rest in rests.items()),
        status.alias("status"),
    )


def _render_header(message: Column, template: ChatTemplate) -> Column:
    return F.concat(
        F.lit(template.opening), message["role"], F.lit(template.after_role)
    )


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    ending = F.lit(template.closing + template.between)
    turns = F.transform(
        messages,
        lambda turn: F.concat(_render_header(turn, template), turn.text, ending),
    )
    return F.array_join(turns, "")


def _mask(messages: Column, template: ChatTemplate) -> Column:
    def trained_length(message: Column) -> Column:
        return F.length(message["text"]) + len(template.closing)

    def whole_length(message: Column) -> Column:
        around = F.length(_render_header(message, template)) + len(template.between)
        return around + trained_length(message)

    def span(message: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.between)
        bounds = F.struct(
            (end - trained_length(message)).alias("start"), end.alias("end")
        )
        return F.when(message["role"] == template.trained_role, bounds)

    turn_ends = _prefix_sums(F.transform(messages, whole_length), F.size(messages))
    return F.array_compact(F.zip_with(messages, turn_ends, span))


def _prefix_sums(numbers: Column, count: Column) -> Column:
    """Each pass adds the entry twice as far back, so the array is copied only a few times."""

    def add_earlier(sums: Column, power: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            sums, lambda own, index: own + or_zero(F.get(sums, index - reach))
        )

    powers = F.sequence(F.lit(0), F.log2(F.greatest(count, F.lit(1))).cast("int"))
    return F.aggregate(powers, numbers, add_earlier)
