"""DataFrame operators: pure ``DataFrame -> DataFrame`` building blocks."""
