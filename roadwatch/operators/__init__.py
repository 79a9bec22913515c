"""The traffic reports as ``DataFrame -> DataFrame`` functions over position reports."""
