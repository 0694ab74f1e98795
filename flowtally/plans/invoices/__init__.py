"""Jobs that flatten, store, audit and aggregate retail invoices."""
