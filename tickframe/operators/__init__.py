"""DataFrame -> DataFrame operators. Each is lazy and composes with ``DataFrame.transform``."""
