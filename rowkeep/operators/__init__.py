"""DataFrame-to-DataFrame transformations. They do not depend on a warehouse and can be used standalone."""
