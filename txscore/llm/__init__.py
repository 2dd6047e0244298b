"""Operators that turn raw text into training data for language models.

All operators handle edge cases as follows; see each operator's docstring for additional rules.

* Rows with a null id are dropped, because results could not reference them.
* Null text is treated as an empty string, and an empty input produces an empty result.
* Texts are always read in full. Task memory scales with the longest text, not with the corpus size.
* Extra columns do not affect an operator, regardless of their names.
"""
