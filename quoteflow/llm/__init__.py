"""Operations on text, vectors and web pages for preparing training corpora.

Nothing else in the library imports this package.
"""
