"""DataFrame -> DataFrame transformations, one function per published table."""
