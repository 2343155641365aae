"""Operators that prepare text corpora for language-model training.

Each module holds one operator. Its main function takes and returns DataFrames
and accepts the column names to work on; a thin ``*_report`` function applies it
to the tables of a folder, ``(spark, tables_dir) -> DataFrame``.

Working columns and staged tables are built from the named columns alone, so
other columns may have any name. White space means the ASCII set space, tab,
line feed, vertical tab, form feed and carriage return; a word is a run of other
characters.
"""
