"""Vector search over tables.

``exact``, ``index``, ``neighbors`` and ``svm`` implement the four search methods. ``clustering``,
``leaves`` and ``quantization`` train and apply the structures used for approximate search.
``blocks``, ``scoring`` and ``matrices`` provide the executor-side logic shared by all methods.
"""
