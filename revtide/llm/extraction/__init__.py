"""Extract the main text of web pages by sequence labelling of their text blocks.

``blocks`` parses a page into leaf blocks, ``lstm`` implements the recurrent network, ``labeller``
trains it, ``layouts`` generates synthetic training pages, and ``main_text`` is the Spark operator.
"""
