"""Operators for preparing training text for language models.

Each module holds one operator with its own general interface;
:mod:`talentscope.llm.queries` applies them to a folder of tables. Nothing
outside this package imports it.
"""
