"""Operations on text corpora for language-model training data.

Each module holds one operation over a table of documents (or web pages);
``tables`` applies them to the corpus tables of a data folder.  Nothing else
in the library depends on this package.
"""
