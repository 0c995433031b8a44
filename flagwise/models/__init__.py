"""Models: one-vs-one support vector classifiers, kernel maps and two small networks."""
