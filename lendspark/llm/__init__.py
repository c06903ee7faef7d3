"""Operators that prepare a text corpus for training language models.

Each operator reads only the columns listed in its docstring, so extra input columns never collide with
its internal ones. Filtering operators return all input columns unchanged. Null text is treated as
empty unless documented otherwise, and empty input gives empty output.
"""
