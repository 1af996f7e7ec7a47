"""Registry of predefined queries, keyed by name."""

import inspect

from sitelens.queries import clients, corpus, graph, requests, streams

QUERIES = {
    name: function
    for module in (graph, corpus, requests, streams, clients)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
