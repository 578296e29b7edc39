"""Readers and writers: text, CSV variants, LIBSVM, charsets, shapefiles, JDBC."""
