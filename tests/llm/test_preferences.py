from __future__ import annotations

from orderwell.llm.preferences import Template, format_preferences

#: Made-up chat turns.
ASK, TELL, MORE = ("user", "What is é?"), ("assistant", "A letter."), ("user", "Thanks")
CASES = {
    "answer differs": ([ASK, TELL], [ASK, ("assistant", "No idea")], 1),
    "later answers": ([ASK, TELL, MORE, TELL], [ASK, TELL, MORE, ("assistant", None)], 3),
    "longer": ([ASK, TELL, MORE], [ASK, TELL], 2),
    "equal": ([ASK, TELL], [ASK, TELL], 2),
    "nothing shared": ([ASK], [MORE, TELL], 0),
    "missing": (None, [ASK, TELL], 0),
    "empty": ([], [], 0),
    "no role": ([(None, "x"), TELL], [(None, "x"), ASK], 1),
}


def test_cases(spark):
    turns = "array<struct<role:string,text:string>>"
    pairs = spark.createDataFrame([(k, a, b, "clash") for k, (a, b, _) in CASES.items()],
                                  f"name string, chosen {turns}, rejected {turns}, prompt string")
    shape = Template()
    text = lambda t: f"{shape.opening}{t[0] or ''}{shape.between}{t[1] or ''}{shape.closing}"
    for row in format_preferences(pairs).collect():
        chosen, rejected, common = CASES[row.name]
        assert row.prompt_turns == common
        assert row.prompt == "".join(map(text, (chosen or [])[:common]))
        for turns, whole, mask in ((chosen, row.chosen_text, row.chosen_mask), (rejected, row.rejected_text, row.rejected_mask)):
            rest = (turns or [])[common:]
            assert whole == "".join(map(text, rest))
            assert [whole[s.start:s.end] for s in mask] == [
                (t[1] or "") + shape.closing for t in rest if t[0] == "assistant"]
