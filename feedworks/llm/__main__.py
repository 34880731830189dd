import sys

from feedworks.cli import main
from feedworks.llm import queries

if __name__ == "__main__":
    sys.exit(main(module=queries))
