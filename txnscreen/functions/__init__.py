"""Row-level Column expressions that run natively in the JVM.

Building a large expression takes hundreds of Py4J calls, so the largest are cached and reused.
"""
