"""Writers: catalog tables, keyed files, message topics and document collections."""
