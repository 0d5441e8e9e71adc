"""DataFrame operators: joins, top-1 per key, consolidation, crosswalks, merge and history."""
