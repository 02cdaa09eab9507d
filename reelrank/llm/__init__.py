"""Text corpus preparation for language model training: filtering, deduplication, decontamination and tokenisation.

A corpus is a DataFrame with an integer ``doc_id`` and a valid UTF-8 ``text``. Unless an operator documents otherwise:

* null text is treated as empty, and text is never truncated;
* each input row produces one output row, even if its ``doc_id`` is null or duplicated;
* other columns pass through, but an output column overwrites an input column of the same name;
* empty input produces an empty result with the usual schema.
"""
